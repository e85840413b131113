-- Mean class number of training listings sharing the rounded latitude or capitals share.
WITH l AS (
  SELECT listing_id, interest_level,
         (CASE interest_level WHEN 'high' THEN 0 WHEN 'medium' THEN 1 WHEN 'low' THEN 2 END)::DOUBLE AS y,
         round(latitude, 2) AS lat,
         round(coalesce(100.0 * length(regexp_replace(description, '[^\p{Lu}]', '', 'g')) / nullif(length(description), 0), 0.0), 2) AS up
  FROM listings
),
tr AS (SELECT * FROM l WHERE interest_level IS NOT NULL),
a AS (SELECT avg(y) AS m FROM tr),
ml AS (SELECT lat, avg(y) AS m FROM tr GROUP BY lat),
mu AS (SELECT up, avg(y) AS m FROM tr GROUP BY up)
SELECT l.listing_id::BIGINT AS listing_id, coalesce(ml.m, a.m) AS latitude_mean, coalesce(mu.m, a.m) AS upper_percent_mean
FROM l CROSS JOIN a LEFT JOIN ml ON l.lat = ml.lat LEFT JOIN mu ON l.up = mu.up
WHERE l.interest_level IS NULL
