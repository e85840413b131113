-- Equal-frequency bins: longitude and image time (20, fitted on training listings),
-- price per bedroom (7, fitted on training and on scored listings separately).
WITH l AS (
  SELECT l.*, CASE WHEN bedrooms = 0 THEN NULL ELSE price::DOUBLE / bedrooms END AS price_t,
         (CASE WHEN i.time_stamp < 1467331200 THEN 1478129766 ELSE i.time_stamp END)::DOUBLE AS ts
  FROM listings l LEFT JOIN listing_images i ON l.listing_id = i.listing_id
),
e AS (
  SELECT list_sort(list_distinct(quantile_cont(longitude, [0.0, 0.05, 0.1, 0.15, 0.2, 0.25, 0.3, 0.35, 0.4, 0.45, 0.5, 0.55, 0.6, 0.65, 0.7, 0.75, 0.8, 0.85, 0.9, 0.95, 1.0]))) AS lon,
         list_sort(list_distinct(quantile_cont(ts, [0.0, 0.05, 0.1, 0.15, 0.2, 0.25, 0.3, 0.35, 0.4, 0.45, 0.5, 0.55, 0.6, 0.65, 0.7, 0.75, 0.8, 0.85, 0.9, 0.95, 1.0]))) AS tse,
         list_sort(list_distinct(quantile_cont(price_t, [0.0, 0.14285714285714285, 0.2857142857142857, 0.42857142857142855, 0.5714285714285714, 0.7142857142857143, 0.8571428571428571, 1.0]))) AS pt
  FROM l WHERE interest_level IS NOT NULL
),
s AS (
  SELECT list_sort(list_distinct(quantile_cont(price_t, [0.0, 0.14285714285714285, 0.2857142857142857, 0.42857142857142855, 0.5714285714285714, 0.7142857142857143, 0.8571428571428571, 1.0]))) AS ps
  FROM l WHERE interest_level IS NULL
)
SELECT listing_id::BIGINT AS listing_id,
       (CASE WHEN longitude IS NULL OR longitude < e.lon[1] OR longitude > e.lon[len(e.lon)] THEN NULL
             ELSE len(list_filter(e.lon[2:len(e.lon) - 1], lambda x: x < longitude)) END)::INTEGER AS longitude_bin,
       (CASE WHEN interest_level IS NOT NULL THEN
          CASE WHEN price_t IS NULL OR price_t < e.pt[1] OR price_t > e.pt[len(e.pt)] THEN NULL
               ELSE len(list_filter(e.pt[2:len(e.pt) - 1], lambda x: x < price_t)) END
        ELSE
          CASE WHEN price_t IS NULL OR price_t < s.ps[1] OR price_t > s.ps[len(s.ps)] THEN NULL
               ELSE len(list_filter(s.ps[2:len(s.ps) - 1], lambda x: x < price_t)) END
        END)::INTEGER AS price_t_bin,
       (CASE WHEN ts IS NULL OR ts < e.tse[1] OR ts > e.tse[len(e.tse)] THEN NULL
             ELSE len(list_filter(e.tse[2:len(e.tse) - 1], lambda x: x < ts)) END)::INTEGER AS time_stamp_bin
FROM l, e, s
