-- Target orders crossed with the products their users bought in history.
WITH o AS (
  SELECT *, lower(trim(eval_set)) AS es FROM basket_orders
),
h AS (
  SELECT DISTINCT l.order_id, l.product_id, l.add_to_cart_order, l.reordered,
         o.user_id, o.order_number, o.order_hour_of_day
  FROM order_lines l JOIN o ON l.order_id = o.order_id
  WHERE o.es = 'prior'
),
t AS (SELECT order_id, user_id, es FROM o WHERE es IN ('train', 'test')),
b AS (SELECT DISTINCT user_id, product_id FROM h),
own AS (SELECT DISTINCT order_id, product_id FROM order_lines)
SELECT t.order_id::BIGINT AS order_id, t.user_id::BIGINT AS user_id,
       b.product_id::INTEGER AS product_id, t.es AS eval_set,
       (CASE WHEN t.es = 'train' THEN (CASE WHEN own.order_id IS NULL THEN 0 ELSE 1 END) END)::INTEGER AS label
FROM t JOIN b ON t.user_id = b.user_id
LEFT JOIN own ON own.order_id = t.order_id AND own.product_id = b.product_id
