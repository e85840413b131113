-- Bed-bath ratio, city prefix, 20 by 20 location cell and dense codes (null ranks first).
WITH e AS (
  SELECT list_sort(list_distinct(quantile_cont(longitude::DOUBLE, [0.0, 0.05, 0.1, 0.15, 0.2, 0.25, 0.3, 0.35, 0.4, 0.45, 0.5, 0.55, 0.6, 0.65, 0.7, 0.75, 0.8, 0.85, 0.9, 0.95, 1.0]))) AS lon,
         list_sort(list_distinct(quantile_cont(latitude::DOUBLE, [0.0, 0.05, 0.1, 0.15, 0.2, 0.25, 0.3, 0.35, 0.4, 0.45, 0.5, 0.55, 0.6, 0.65, 0.7, 0.75, 0.8, 0.85, 0.9, 0.95, 1.0]))) AS lat
  FROM parcels
),
b AS (
  SELECT p.*,
         CASE WHEN bathroomcnt = 0 THEN NULL ELSE bedroomcnt::DOUBLE / bathroomcnt END AS bedbathratio,
         substring(rawcensustractandblock, 1, 4) AS city,
         chr((97 + CASE WHEN longitude IS NULL OR longitude < e.lon[1] OR longitude > e.lon[len(e.lon)] THEN NULL
              ELSE len(list_filter(e.lon[2:len(e.lon) - 1], lambda x: x < longitude)) END)::INTEGER)
         || chr((97 + CASE WHEN latitude IS NULL OR latitude < e.lat[1] OR latitude > e.lat[len(e.lat)] THEN NULL
              ELSE len(list_filter(e.lat[2:len(e.lat) - 1], lambda x: x < latitude)) END)::INTEGER) AS cell
  FROM parcels p, e
)
SELECT parcelid::BIGINT AS parcelid, bedbathratio, city, cell,
       (dense_rank() OVER (ORDER BY city NULLS FIRST) - 1)::INTEGER AS city_code,
       (dense_rank() OVER (ORDER BY cell NULLS FIRST) - 1)::INTEGER AS grid_code,
       (dense_rank() OVER (ORDER BY regionidcity NULLS FIRST) - 1)::INTEGER AS regionidcity_code,
       (dense_rank() OVER (ORDER BY yearbuilt NULLS FIRST) - 1)::INTEGER AS yearbuilt_code
FROM b
