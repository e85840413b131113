-- Coverage, repeats, missing values and non-distributions per model.
WITH s AS (
  SELECT *, (low IS NOT NULL AND NOT ((low)::VARCHAR ILIKE '%nan' OR (low)::VARCHAR ILIKE '%inf') AND medium IS NOT NULL AND NOT ((medium)::VARCHAR ILIKE '%nan' OR (medium)::VARCHAR ILIKE '%inf')
             AND high IS NOT NULL AND NOT ((high)::VARCHAR ILIKE '%nan' OR (high)::VARCHAR ILIKE '%inf')) AS fin
  FROM listing_submissions
),
p AS (
  SELECT model, count(*) AS rows, count(DISTINCT listing_id) AS dl,
         count(*) FILTER (WHERE NOT fin) AS nf,
         count(*) FILTER (WHERE fin AND abs(low + medium + high - 1) > 1e-4) AS un
  FROM s GROUP BY model
),
d AS (SELECT model, count(*) AS n FROM (SELECT DISTINCT model, listing_id, high, medium, low FROM listing_submissions) GROUP BY model),
c AS (
  SELECT model, count(*) AS covered FROM (SELECT DISTINCT model, listing_id FROM listing_submissions) x
  WHERE listing_id IN (SELECT listing_id FROM listings) GROUP BY model
)
SELECT p.model, p.rows::BIGINT AS rows, p.dl::BIGINT AS distinct_listings, (p.rows - d.n)::BIGINT AS repeated_rows,
       p.nf::BIGINT AS nonfinite_rows, p.un::BIGINT AS unnormalised_rows,
       ((SELECT count(*) FROM listings) - coalesce(c.covered, 0))::BIGINT AS missing_listings
FROM p JOIN d ON p.model = d.model LEFT JOIN c ON p.model = c.model
