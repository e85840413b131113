-- Distance from the training median point and from five landmarks.
WITH m AS (
  SELECT median(latitude) AS mlat, median(longitude) AS mlon
  FROM listings WHERE interest_level IS NOT NULL
)
SELECT listing_id::BIGINT AS listing_id,
       sqrt(pow(longitude - m.mlon, 2) + pow(latitude - m.mlat, 2)) AS distance,
       60 * sqrt(pow(40.728333 - latitude, 2) + pow((-73.994167 - longitude) * cos(radians(41)), 2)) AS distance_manhattan,
       60 * sqrt(pow(40.67822 - latitude, 2) + pow((-73.952222 - longitude) * cos(radians(41)), 2)) AS distance_brooklyn,
       60 * sqrt(pow(40.837222 - latitude, 2) + pow((-73.886111 - longitude) * cos(radians(41)), 2)) AS distance_bronx,
       60 * sqrt(pow(40.75 - latitude, 2) + pow((-73.866667 - longitude) * cos(radians(41)), 2)) AS distance_queens,
       60 * sqrt(pow(40.576281 - latitude, 2) + pow((-74.144839 - longitude) * cos(radians(41)), 2)) AS distance_staten
FROM listings, m
