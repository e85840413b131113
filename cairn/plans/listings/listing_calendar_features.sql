-- Calendar parts of the creation time, weekday Monday 0.
SELECT listing_id::BIGINT AS listing_id, month(created)::INTEGER AS month,
       year(created)::VARCHAR || '_' || month(created)::VARCHAR AS year_month,
       (isodow(created) - 1)::INTEGER AS weekday,
       (isodow(created) >= 6)::INTEGER AS weekend,
       (isodow(created) = 5)::INTEGER AS friday
FROM listings
