-- Pairs of products that share at least one in every 1,000 history baskets.
WITH basket AS (
  SELECT DISTINCT l.order_id, l.product_id FROM order_lines l JOIN basket_orders o USING (order_id)
  WHERE lower(trim(o.eval_set)) = 'prior'
),
total AS (SELECT count(DISTINCT order_id) AS n FROM basket),
item AS (SELECT product_id, count(*) AS n FROM basket GROUP BY product_id),
pair AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders
  FROM basket a JOIN basket b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL
)
SELECT product_a, product_b, orders, orders / t.n AS support, orders / a.n AS confidence_ab, orders / b.n AS confidence_ba,
       orders * t.n / (a.n::DOUBLE * b.n) AS lift
FROM pair CROSS JOIN total t JOIN item a ON a.product_id = product_a JOIN item b ON b.product_id = product_b
WHERE 1000 * orders >= t.n
