-- Manager class shares over all training listings for listings to score; unseen managers
-- get the mean out-of-fold share.
WITH tr AS (
  SELECT listing_id, manager_id, interest_level, (listing_id % 5) AS fold
  FROM listings WHERE interest_level IN ('low', 'medium', 'high')
),
oof AS (
  SELECT t.listing_id, t.fold,
         (SELECT count(*) FILTER (WHERE o.interest_level = 'low')::DOUBLE / nullif(count(*), 0) FROM tr o
           WHERE o.manager_id = t.manager_id AND o.fold <> t.fold) AS manager_low,
         (SELECT count(*) FILTER (WHERE o.interest_level = 'medium')::DOUBLE / nullif(count(*), 0) FROM tr o
           WHERE o.manager_id = t.manager_id AND o.fold <> t.fold) AS manager_medium,
         (SELECT count(*) FILTER (WHERE o.interest_level = 'high')::DOUBLE / nullif(count(*), 0) FROM tr o
           WHERE o.manager_id = t.manager_id AND o.fold <> t.fold) AS manager_high
  FROM tr t
),
f AS (SELECT avg(manager_low) AS fl, avg(manager_medium) AS fm, avg(manager_high) AS fh FROM oof),
r AS (
  SELECT manager_id, count(*) FILTER (WHERE interest_level = 'low')::DOUBLE / count(*) AS rl,
         count(*) FILTER (WHERE interest_level = 'medium')::DOUBLE / count(*) AS rm,
         count(*) FILTER (WHERE interest_level = 'high')::DOUBLE / count(*) AS rh
  FROM tr GROUP BY manager_id
)
SELECT l.listing_id::BIGINT AS listing_id, coalesce(r.rl, f.fl) AS manager_low,
       coalesce(r.rm, f.fm) AS manager_medium, coalesce(r.rh, f.fh) AS manager_high
FROM listings l CROSS JOIN f LEFT JOIN r ON l.manager_id = r.manager_id
WHERE l.interest_level IS NULL
