-- Polar form about a fixed centre and axes rotated by 15, 30, 45 and 60 degrees.
WITH p AS (SELECT *, latitude - 40.78222222 AS x, longitude + 73.96527777 AS y FROM listings)
SELECT listing_id::BIGINT AS listing_id, sqrt(x * x + y * y) AS rho, atan2(y, x) AS phi,
       latitude * cos(radians(15)) + longitude * sin(radians(15)) AS rot15_x,
       longitude * cos(radians(15)) - latitude * sin(radians(15)) AS rot15_y,
       latitude * cos(radians(30)) + longitude * sin(radians(30)) AS rot30_x,
       longitude * cos(radians(30)) - latitude * sin(radians(30)) AS rot30_y,
       latitude * cos(radians(45)) + longitude * sin(radians(45)) AS rot45_x,
       longitude * cos(radians(45)) - latitude * sin(radians(45)) AS rot45_y,
       latitude * cos(radians(60)) + longitude * sin(radians(60)) AS rot60_x,
       longitude * cos(radians(60)) - latitude * sin(radians(60)) AS rot60_y
FROM p
