-- 12 by 12 equal-frequency location cell per listing (fitted on training listings), coded densely.
WITH e AS (
  SELECT list_sort(list_distinct(quantile_cont(longitude, [0.0, 0.08333333333333333, 0.16666666666666666, 0.25, 0.3333333333333333, 0.4166666666666667, 0.5, 0.5833333333333334, 0.6666666666666666, 0.75, 0.8333333333333334, 0.9166666666666666, 1.0]))) AS lon,
         list_sort(list_distinct(quantile_cont(latitude, [0.0, 0.08333333333333333, 0.16666666666666666, 0.25, 0.3333333333333333, 0.4166666666666667, 0.5, 0.5833333333333334, 0.6666666666666666, 0.75, 0.8333333333333334, 0.9166666666666666, 1.0]))) AS lat
  FROM listings WHERE interest_level IS NOT NULL
),
b AS (
  SELECT listing_id,
         CASE WHEN longitude IS NULL OR longitude < e.lon[1] OR longitude > e.lon[len(e.lon)] THEN NULL
              ELSE len(list_filter(e.lon[2:len(e.lon) - 1], lambda x: x < longitude)) END AS lb,
         CASE WHEN latitude IS NULL OR latitude < e.lat[1] OR latitude > e.lat[len(e.lat)] THEN NULL
              ELSE len(list_filter(e.lat[2:len(e.lat) - 1], lambda x: x < latitude)) END AS ab
  FROM listings, e
),
c AS (SELECT listing_id, chr((97 + lb)::INTEGER) || chr((97 + ab)::INTEGER) AS cell FROM b),
codes AS (SELECT cell, (row_number() OVER (ORDER BY cell) - 1) AS grid FROM (SELECT DISTINCT cell FROM c WHERE cell IS NOT NULL))
SELECT c.listing_id::BIGINT AS listing_id, c.cell, codes.grid::INTEGER AS grid
FROM c LEFT JOIN codes ON c.cell = codes.cell
