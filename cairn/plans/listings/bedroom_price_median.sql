-- Median price per bedroom count over all listings, and median minus price.
WITH m AS (SELECT bedrooms, quantile_cont(price::DOUBLE, 0.5) AS med FROM listings GROUP BY bedrooms)
SELECT l.listing_id::BIGINT AS listing_id, l.bedrooms::INTEGER AS bedrooms,
       m.med AS bedrooms_med, m.med - l.price AS bedrooms_value
FROM listings l LEFT JOIN m ON l.bedrooms = m.bedrooms
