-- History lines and reorder share per department and hour of day.
WITH o AS (
  SELECT *, lower(trim(eval_set)) AS es FROM basket_orders
),
h AS (
  SELECT DISTINCT l.order_id, l.product_id, l.add_to_cart_order, l.reordered,
         o.user_id, o.order_number, o.order_hour_of_day
  FROM order_lines l JOIN o ON l.order_id = o.order_id
  WHERE o.es = 'prior'
)
SELECT p.department_id::SMALLINT AS department_id, h.order_hour_of_day::INTEGER AS order_hour_of_day,
       count(*)::BIGINT AS lines, avg(h.reordered::DOUBLE) AS reorder_share
FROM h JOIN products p ON h.product_id = p.product_id
GROUP BY 1, 2
