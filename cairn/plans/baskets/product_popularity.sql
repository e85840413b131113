-- Purchases, reorders and reorder rate per product over distinct prior-order lines.
WITH o AS (
  SELECT *, lower(trim(eval_set)) AS es FROM basket_orders
),
h AS (
  SELECT DISTINCT l.order_id, l.product_id, l.add_to_cart_order, l.reordered,
         o.user_id, o.order_number, o.order_hour_of_day
  FROM order_lines l JOIN o ON l.order_id = o.order_id
  WHERE o.es = 'prior'
),
p AS (
  SELECT product_id, count(*) AS purchases, count(*) FILTER (WHERE reordered = 1) AS reorders
  FROM h GROUP BY product_id
)
SELECT p.product_id::INTEGER AS product_id, p.purchases::BIGINT AS purchases,
       p.reorders::BIGINT AS reorders, p.reorders::DOUBLE / p.purchases AS reorder_rate,
       pr.aisle_id::SMALLINT AS aisle_id, pr.department_id::SMALLINT AS department_id
FROM p LEFT JOIN products pr ON p.product_id = pr.product_id
