-- Lines, reorders, first and second purchases per product, by occurrence number.
WITH o AS (
  SELECT *, lower(trim(eval_set)) AS es FROM basket_orders
),
h AS (
  SELECT DISTINCT l.order_id, l.product_id, l.add_to_cart_order, l.reordered,
         o.user_id, o.order_number, o.order_hour_of_day
  FROM order_lines l JOIN o ON l.order_id = o.order_id
  WHERE o.es = 'prior'
),
occ AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, product_id
                               ORDER BY order_number, add_to_cart_order, order_id) AS occurrence
  FROM h
),
p AS (
  SELECT product_id, count(*) AS n, count(*) FILTER (WHERE reordered = 1) AS r,
         count(*) FILTER (WHERE occurrence = 1) AS first_buys,
         count(*) FILTER (WHERE occurrence = 2) AS second_buys
  FROM occ GROUP BY product_id
)
SELECT product_id::INTEGER AS product_id, n::BIGINT AS n, r::BIGINT AS r,
       first_buys::BIGINT AS first_buys, second_buys::BIGINT AS second_buys,
       second_buys::DOUBLE / nullif(first_buys, 0) AS second_over_first,
       r::DOUBLE / nullif(n, 0) AS reorder_ratio,
       1 + r::DOUBLE / nullif(first_buys, 0) AS reorder_times
FROM p
