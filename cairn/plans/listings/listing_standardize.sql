-- Numeric columns scaled by mean and population deviation of the listings to score.
WITH s AS (
  SELECT avg(bathrooms::DOUBLE) AS m1, stddev_pop(bathrooms::DOUBLE) AS s1,
         avg(bedrooms::DOUBLE) AS m2, stddev_pop(bedrooms::DOUBLE) AS s2,
         avg(price::DOUBLE) AS m3, stddev_pop(price::DOUBLE) AS s3,
         avg(latitude::DOUBLE) AS m4, stddev_pop(latitude::DOUBLE) AS s4,
         avg(longitude::DOUBLE) AS m5, stddev_pop(longitude::DOUBLE) AS s5
  FROM listings WHERE interest_level IS NULL
)
SELECT listing_id::BIGINT AS listing_id,
       CASE WHEN s1 = 0 THEN 0.0 ELSE (bathrooms - m1) / s1 END AS bathrooms,
       CASE WHEN s2 = 0 THEN 0.0 ELSE (bedrooms - m2) / s2 END AS bedrooms,
       CASE WHEN s3 = 0 THEN 0.0 ELSE (price - m3) / s3 END AS price,
       CASE WHEN s4 = 0 THEN 0.0 ELSE (latitude - m4) / s4 END AS latitude,
       CASE WHEN s5 = 0 THEN 0.0 ELSE (longitude - m5) / s5 END AS longitude
FROM listings, s
