-- Items, distinct items, history orders and reordered share per user.
WITH o AS (
  SELECT *, lower(trim(eval_set)) AS es FROM basket_orders
),
h AS (
  SELECT DISTINCT l.order_id, l.product_id, l.add_to_cart_order, l.reordered,
         o.user_id, o.order_number, o.order_hour_of_day
  FROM order_lines l JOIN o ON l.order_id = o.order_id
  WHERE o.es = 'prior'
)
SELECT user_id::BIGINT AS user_id, count(*)::BIGINT AS items,
       count(DISTINCT product_id)::BIGINT AS distinct_items,
       count(DISTINCT order_id)::BIGINT AS history_orders,
       count(*)::DOUBLE / count(DISTINCT order_id) AS items_per_order,
       (count(*) FILTER (WHERE order_number > 1 AND reordered = 1))::DOUBLE
         / nullif(count(*) FILTER (WHERE order_number > 1), 0) AS reorder_ratio
FROM h GROUP BY user_id
