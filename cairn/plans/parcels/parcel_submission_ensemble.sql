-- Mean over models of each month's prediction per parcel, NaN and null skipped.
WITH s AS (SELECT DISTINCT * FROM parcel_submissions)
SELECT parcelid::BIGINT AS ParcelId,
       avg(CASE WHEN NOT (m201610)::VARCHAR ILIKE '%nan' THEN m201610 END) AS "201610",
       avg(CASE WHEN NOT (m201611)::VARCHAR ILIKE '%nan' THEN m201611 END) AS "201611",
       avg(CASE WHEN NOT (m201612)::VARCHAR ILIKE '%nan' THEN m201612 END) AS "201612",
       avg(CASE WHEN NOT (m201710)::VARCHAR ILIKE '%nan' THEN m201710 END) AS "201710",
       avg(CASE WHEN NOT (m201711)::VARCHAR ILIKE '%nan' THEN m201711 END) AS "201711",
       avg(CASE WHEN NOT (m201712)::VARCHAR ILIKE '%nan' THEN m201712 END) AS "201712"
FROM s GROUP BY parcelid
