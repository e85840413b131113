-- Multiclass log loss per model on training listings.
WITH s AS (
  SELECT DISTINCT * FROM listing_submissions
  WHERE NOT (low IS NULL OR medium IS NULL OR high IS NULL OR (low)::VARCHAR ILIKE '%nan' OR (medium)::VARCHAR ILIKE '%nan' OR (high)::VARCHAR ILIKE '%nan')
),
j AS (
  SELECT s.model, (CASE l.interest_level WHEN 'low' THEN s.low WHEN 'medium' THEN s.medium ELSE s.high END)
           / (s.low + s.medium + s.high) AS p
  FROM s JOIN listings l ON s.listing_id = l.listing_id
  WHERE l.interest_level IN ('low', 'medium', 'high')
)
SELECT model, count(*)::BIGINT AS rows, avg(-ln(least(greatest(p, 1e-15), 1 - 1e-15))) AS logloss
FROM j GROUP BY model
