-- Purchases and reorders per product over all distinct order lines (no history filter).
WITH l AS (SELECT DISTINCT order_id, product_id, add_to_cart_order, reordered FROM order_lines)
SELECT product_id::INTEGER AS product_id, count(*)::BIGINT AS purchases,
       count(*) FILTER (WHERE reordered = 1)::BIGINT AS reorders,
       (count(*) FILTER (WHERE reordered = 1))::DOUBLE / count(*) AS reorder_rate
FROM l GROUP BY product_id
