-- Most frequent training price among listings with the same bedrooms, bathrooms, tag count
-- and grid cell, dropping the last key in turn when no training listing matches.
WITH e AS (
  SELECT list_sort(list_distinct(quantile_cont(longitude, [0.0, 0.08333333333333333, 0.16666666666666666, 0.25, 0.3333333333333333, 0.4166666666666667, 0.5, 0.5833333333333334, 0.6666666666666666, 0.75, 0.8333333333333334, 0.9166666666666666, 1.0]))) AS lon,
         list_sort(list_distinct(quantile_cont(latitude, [0.0, 0.08333333333333333, 0.16666666666666666, 0.25, 0.3333333333333333, 0.4166666666666667, 0.5, 0.5833333333333334, 0.6666666666666666, 0.75, 0.8333333333333334, 0.9166666666666666, 1.0]))) AS lat
  FROM listings WHERE interest_level IS NOT NULL
),
b AS (
  SELECT l.*, len(features) AS nf,
         chr((97 + CASE WHEN longitude IS NULL OR longitude < e.lon[1] OR longitude > e.lon[len(e.lon)] THEN NULL
              ELSE len(list_filter(e.lon[2:len(e.lon) - 1], lambda x: x < longitude)) END)::INTEGER)
         || chr((97 + CASE WHEN latitude IS NULL OR latitude < e.lat[1] OR latitude > e.lat[len(e.lat)] THEN NULL
              ELSE len(list_filter(e.lat[2:len(e.lat) - 1], lambda x: x < latitude)) END)::INTEGER) AS cell
  FROM listings l, e
),
codes AS (SELECT cell, row_number() OVER (ORDER BY cell) - 1 AS grid FROM (SELECT DISTINCT cell FROM b WHERE cell IS NOT NULL)),
g AS (SELECT b.*, codes.grid FROM b LEFT JOIN codes ON b.cell = codes.cell),
tr AS (SELECT * FROM g WHERE interest_level IS NOT NULL),
m4 AS (SELECT bedrooms, bathrooms, nf, grid, price, row_number() OVER (PARTITION BY bedrooms, bathrooms, nf, grid ORDER BY count(*) DESC, price) AS r FROM tr GROUP BY bedrooms, bathrooms, nf, grid, price),
m3 AS (SELECT bedrooms, bathrooms, nf, price, row_number() OVER (PARTITION BY bedrooms, bathrooms, nf ORDER BY count(*) DESC, price) AS r FROM tr GROUP BY bedrooms, bathrooms, nf, price),
m2 AS (SELECT bedrooms, bathrooms, price, row_number() OVER (PARTITION BY bedrooms, bathrooms ORDER BY count(*) DESC, price) AS r FROM tr GROUP BY bedrooms, bathrooms, price),
m1 AS (SELECT bedrooms, price, row_number() OVER (PARTITION BY bedrooms ORDER BY count(*) DESC, price) AS r FROM tr GROUP BY bedrooms, price),
m0 AS (SELECT price, row_number() OVER (ORDER BY count(*) DESC, price) AS r FROM tr GROUP BY price),
x AS (
  SELECT g.listing_id, g.price,
         coalesce(m4.price, m3.price, m2.price, m1.price, (SELECT price FROM m0 WHERE r = 1)) AS ep
  FROM g
  LEFT JOIN m4 ON m4.r = 1 AND g.bedrooms IS NOT DISTINCT FROM m4.bedrooms AND g.bathrooms IS NOT DISTINCT FROM m4.bathrooms
             AND g.nf IS NOT DISTINCT FROM m4.nf AND g.grid IS NOT DISTINCT FROM m4.grid
  LEFT JOIN m3 ON m3.r = 1 AND g.bedrooms IS NOT DISTINCT FROM m3.bedrooms AND g.bathrooms IS NOT DISTINCT FROM m3.bathrooms
             AND g.nf IS NOT DISTINCT FROM m3.nf
  LEFT JOIN m2 ON m2.r = 1 AND g.bedrooms IS NOT DISTINCT FROM m2.bedrooms AND g.bathrooms IS NOT DISTINCT FROM m2.bathrooms
  LEFT JOIN m1 ON m1.r = 1 AND g.bedrooms IS NOT DISTINCT FROM m1.bedrooms
)
SELECT listing_id::BIGINT AS listing_id, ep::BIGINT AS exp_price, (price - ep)::BIGINT AS overprice FROM x
