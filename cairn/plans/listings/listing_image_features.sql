-- Calendar parts of the fixed image time and whole days before the latest image.
WITH i AS (
  SELECT listing_id, CASE WHEN time_stamp < 1467331200 THEN 1478129766 ELSE time_stamp END AS ts
  FROM listing_images
),
d AS (SELECT *, make_timestamp(ts * 1000000) AS img, max(ts) OVER () AS latest FROM i)
SELECT listing_id::BIGINT AS listing_id, ts::BIGINT AS time_stamp, img AS img_date,
       ((latest - ts) // 86400)::INTEGER AS days_passed,
       month(img)::INTEGER AS month, weekofyear(img)::INTEGER AS iso_week,
       day(img)::INTEGER AS day, (isodow(img) - 1)::INTEGER AS dayofweek,
       dayofyear(img)::INTEGER AS dayofyear, hour(img)::INTEGER AS hour,
       (CASE WHEN day(img) < 10 THEN 1 WHEN day(img) < 20 THEN 2 ELSE 3 END)::INTEGER AS month_part
FROM d
