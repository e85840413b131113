-- Target order hour, gap since previous order, and gap over the user's mean prior gap.
WITH o AS (SELECT *, lower(trim(eval_set)) AS es FROM basket_orders),
g AS (SELECT user_id, avg(days_since_prior_order::DOUBLE) AS mg FROM o WHERE es = 'prior' GROUP BY user_id)
SELECT o.order_id::BIGINT AS order_id, o.user_id::BIGINT AS user_id, o.es AS eval_set,
       o.order_hour_of_day::INTEGER AS order_hour_of_day,
       o.days_since_prior_order::DOUBLE AS days_since_prior_order,
       o.days_since_prior_order::DOUBLE / nullif(g.mg, 0) AS days_ratio
FROM o LEFT JOIN g ON o.user_id = g.user_id
WHERE o.es IN ('train', 'test')
