-- The ten products that each user lacks and that the products they buy suggest most.
WITH line AS (
  SELECT DISTINCT o.user_id, l.order_id, l.product_id FROM order_lines l JOIN basket_orders o USING (order_id)
  WHERE lower(trim(o.eval_set)) = 'prior'
),
item AS (SELECT product_id, count(*) AS n FROM line GROUP BY product_id),
pair AS (
  SELECT a.product_id AS because_id, b.product_id, count(*) AS n
  FROM line a JOIN line b ON a.order_id = b.order_id AND a.product_id != b.product_id GROUP BY ALL
  HAVING 1000 * count(*) >= (SELECT count(DISTINCT order_id) FROM line)
),
owned AS (SELECT DISTINCT user_id, product_id FROM line),
led AS (
  SELECT o.user_id, p.product_id, p.because_id, p.n / i.n AS confidence
  FROM owned o JOIN pair p ON p.because_id = o.product_id JOIN item i ON i.product_id = p.because_id
  WHERE (o.user_id, p.product_id) NOT IN (SELECT (user_id, product_id) FROM owned)
),
best AS (
  SELECT * FROM led QUALIFY row_number() OVER (PARTITION BY user_id, product_id ORDER BY confidence DESC, because_id) = 1
)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY confidence DESC, product_id))::INTEGER AS rank,
       product_id, because_id, confidence
FROM best QUALIFY rank <= 10
