-- Mean F1 of threshold-0.21 baskets against the reordered contents of scored train orders.
WITH o AS (
  SELECT *, lower(trim(eval_set)) AS es FROM basket_orders
),
h AS (
  SELECT DISTINCT l.order_id, l.product_id, l.add_to_cart_order, l.reordered,
         o.user_id, o.order_number, o.order_hour_of_day
  FROM order_lines l JOIN o ON l.order_id = o.order_id
  WHERE o.es = 'prior'
),
tr AS (
  SELECT order_id, user_id, order_number AS tn FROM o
  WHERE es = 'train' AND order_id IN (SELECT order_id FROM basket_scores)
),
pred0 AS (
  SELECT DISTINCT s.order_id, s.product_id::VARCHAR AS item FROM basket_scores s
  WHERE s.order_id IN (SELECT order_id FROM tr)
    AND NOT (s.prediction IS NULL OR s.product_id IS NULL OR (s.prediction)::VARCHAR ILIKE '%nan' OR s.prediction <= 0.21)
),
pred AS (
  SELECT * FROM pred0
  UNION ALL SELECT order_id, 'None' FROM tr WHERE order_id NOT IN (SELECT order_id FROM pred0)
),
fb AS (SELECT user_id, product_id, min(order_number) AS fn FROM h GROUP BY user_id, product_id),
truth0 AS (
  SELECT DISTINCT tr.order_id, l.product_id::VARCHAR AS item
  FROM tr JOIN order_lines l ON l.order_id = tr.order_id
  JOIN fb ON fb.user_id = tr.user_id AND fb.product_id = l.product_id
  WHERE fb.fn < tr.tn
),
truth AS (
  SELECT * FROM truth0
  UNION ALL SELECT order_id, 'None' FROM tr WHERE order_id NOT IN (SELECT order_id FROM truth0)
),
j AS (
  SELECT coalesce(p.order_id, t.order_id) AS order_id, p.item AS pi, t.item AS ti
  FROM pred p FULL OUTER JOIN truth t ON p.order_id = t.order_id AND p.item = t.item
),
f AS (
  SELECT order_id,
         count(*) FILTER (WHERE pi IS NOT NULL AND ti IS NOT NULL) AS tp,
         count(*) FILTER (WHERE pi IS NOT NULL AND ti IS NULL) AS fp,
         count(*) FILTER (WHERE pi IS NULL AND ti IS NOT NULL) AS fn
  FROM j GROUP BY order_id
)
SELECT count(*)::BIGINT AS orders, avg(2.0 * tp / (2.0 * tp + fp + fn))::DOUBLE AS mean_f1 FROM f
