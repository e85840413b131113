-- Out-of-fold target means (fold = listing_id mod 5) for training listings.
WITH l AS (
  SELECT listing_id, interest_level,
         (CASE interest_level WHEN 'high' THEN 0 WHEN 'medium' THEN 1 WHEN 'low' THEN 2 END)::DOUBLE AS y,
         round(latitude, 2) AS lat,
         round(coalesce(100.0 * length(regexp_replace(description, '[^\p{Lu}]', '', 'g')) / nullif(length(description), 0), 0.0), 2) AS up
  FROM listings
),
tr AS (SELECT *, (listing_id % 5) AS fold FROM l WHERE interest_level IS NOT NULL)
SELECT t.listing_id::BIGINT AS listing_id, t.fold::INTEGER AS fold,
       coalesce((SELECT avg(o.y) FROM tr o WHERE o.fold <> t.fold AND o.lat = t.lat),
                (SELECT avg(o.y) FROM tr o WHERE o.fold <> t.fold)) AS latitude_mean,
       coalesce((SELECT avg(o.y) FROM tr o WHERE o.fold <> t.fold AND o.up = t.up),
                (SELECT avg(o.y) FROM tr o WHERE o.fold <> t.fold)) AS upper_percent_mean
FROM tr t
