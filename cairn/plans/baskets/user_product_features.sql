-- A user's history with each product.
WITH o AS (
  SELECT *, lower(trim(eval_set)) AS es FROM basket_orders
),
h AS (
  SELECT DISTINCT l.order_id, l.product_id, l.add_to_cart_order, l.reordered,
         o.user_id, o.order_number, o.order_hour_of_day
  FROM order_lines l JOIN o ON l.order_id = o.order_id
  WHERE o.es = 'prior'
)
SELECT user_id::BIGINT AS user_id, product_id::INTEGER AS product_id,
       count(*)::BIGINT AS purchases,
       min(order_number)::INTEGER AS first_order_number,
       max(order_number)::INTEGER AS last_order_number,
       arg_max(order_id, (order_number, order_id))::BIGINT AS last_order_id,
       sum(add_to_cart_order)::BIGINT AS cart_sum,
       avg(add_to_cart_order::DOUBLE) AS cart_mean
FROM h GROUP BY user_id, product_id
