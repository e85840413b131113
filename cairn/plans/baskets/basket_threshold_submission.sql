-- Products scoring strictly above 0.21 per order, ascending, or None.
WITH s AS (
  SELECT order_id, product_id,
         (prediction IS NOT NULL AND NOT (prediction)::VARCHAR ILIKE '%nan' AND prediction > 0.21) AS ok
  FROM basket_scores
),
c AS (
  SELECT order_id, list_sort(list_distinct(list(product_id) FILTER (WHERE ok))) AS ids
  FROM s GROUP BY order_id
)
SELECT order_id::BIGINT AS order_id,
       CASE WHEN len(ids) > 0 THEN array_to_string(ids, ' ') ELSE 'None' END AS products
FROM c
