-- Products bought at least twice, and whether the user's usual time between purchases has passed.
WITH o AS (
  SELECT order_id, user_id, order_number, lower(trim(eval_set)) AS es,
         sum(CASE WHEN isfinite(days_since_prior_order) THEN days_since_prior_order::DOUBLE ELSE 0 END)
           OVER (PARTITION BY user_id ORDER BY order_number, order_id ROWS UNBOUNDED PRECEDING) AS day
  FROM basket_orders
),
bought AS (
  SELECT DISTINCT o.user_id, l.product_id, o.order_id, o.order_number, o.day
  FROM order_lines l JOIN o USING (order_id) WHERE o.es = 'prior'
),
gap AS (
  SELECT *, lead(day) OVER (PARTITION BY user_id, product_id ORDER BY order_number, order_id) - day AS gap FROM bought
),
rhythm AS (
  SELECT user_id, product_id, count(*) AS purchases, median(gap) AS usual_gap, arg_max(day, (order_number, order_id)) AS last_day
  FROM gap GROUP BY ALL HAVING count(*) > 1
)
SELECT o.order_id, r.product_id, r.purchases, r.usual_gap, o.day - r.last_day AS days_since, o.day - r.last_day >= r.usual_gap AS due
FROM o JOIN rhythm r USING (user_id) WHERE o.es IN ('train', 'test')
