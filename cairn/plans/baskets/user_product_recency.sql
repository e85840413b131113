-- Purchase rates, orders since last purchase and hour distance per user-product.
WITH o AS (
  SELECT *, lower(trim(eval_set)) AS es FROM basket_orders
),
h AS (
  SELECT DISTINCT l.order_id, l.product_id, l.add_to_cart_order, l.reordered,
         o.user_id, o.order_number, o.order_hour_of_day
  FROM order_lines l JOIN o ON l.order_id = o.order_id
  WHERE o.es = 'prior'
),
up AS (
  SELECT user_id, product_id, count(*) AS purchases, min(order_number) AS first_n,
         max(order_number) AS last_n, arg_max(order_id, (order_number, order_id)) AS last_id
  FROM h GROUP BY user_id, product_id
),
n AS (SELECT user_id, count(*) AS n FROM o WHERE es = 'prior' GROUP BY user_id),
t AS (SELECT user_id, order_hour_of_day AS th FROM o WHERE es IN ('train', 'test'))
SELECT up.user_id::BIGINT AS user_id, up.product_id::INTEGER AS product_id,
       up.purchases::DOUBLE / n.n AS order_rate,
       (n.n - up.last_n)::INTEGER AS orders_since_last,
       up.purchases::DOUBLE / nullif(n.n - up.first_n + 1, 0) AS rate_since_first,
       least(abs(t.th - lo.order_hour_of_day), 24 - abs(t.th - lo.order_hour_of_day))::INTEGER AS hour_distance
FROM up JOIN t ON up.user_id = t.user_id JOIN n ON up.user_id = n.user_id
LEFT JOIN o lo ON lo.order_id = up.last_id
