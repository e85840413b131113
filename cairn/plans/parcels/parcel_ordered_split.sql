-- The earliest 80,000 distinct sales by (date, parcel, log error) train; the rest validate.
WITH s AS (SELECT DISTINCT * FROM parcel_sales)
SELECT parcelid::BIGINT AS parcelid, transactiondate, logerror,
       CASE WHEN row_number() OVER (ORDER BY transactiondate, parcelid, logerror) <= 80000 THEN 'train' ELSE 'valid' END AS part
FROM s
