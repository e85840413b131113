-- Line statistics per department and aisle.
WITH o AS (
  SELECT *, lower(trim(eval_set)) AS es FROM basket_orders
),
h AS (
  SELECT DISTINCT l.order_id, l.product_id, l.add_to_cart_order, l.reordered,
         o.user_id, o.order_number, o.order_hour_of_day
  FROM order_lines l JOIN o ON l.order_id = o.order_id
  WHERE o.es = 'prior'
)
SELECT p.department_id::SMALLINT AS department_id, p.aisle_id::SMALLINT AS aisle_id,
       count(*)::BIGINT AS lines, count(DISTINCT h.product_id)::BIGINT AS distinct_products,
       count(DISTINCT h.user_id)::BIGINT AS distinct_users,
       avg(h.reordered::DOUBLE) AS reorder_mean, avg(h.add_to_cart_order::DOUBLE) AS cart_mean,
       min(h.add_to_cart_order)::INTEGER AS cart_min, max(h.add_to_cart_order)::INTEGER AS cart_max
FROM h JOIN products p ON h.product_id = p.product_id
GROUP BY p.department_id, p.aisle_id
