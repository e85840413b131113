-- Prior-order count and total and mean days between orders per user.
SELECT user_id::BIGINT AS user_id, count(*)::BIGINT AS orders,
       sum(days_since_prior_order::DOUBLE) AS days_sum,
       avg(days_since_prior_order::DOUBLE) AS days_mean
FROM basket_orders
WHERE lower(trim(eval_set)) = 'prior'
GROUP BY user_id
