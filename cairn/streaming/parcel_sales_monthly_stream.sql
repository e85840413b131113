-- Monthly statistics of distinct sales, late sales in their own month.
WITH s AS (SELECT DISTINCT * FROM parcel_sales)
SELECT strftime(transactiondate, '%Y-%m') AS month, count(*)::BIGINT AS sales,
       count(DISTINCT parcelid)::BIGINT AS parcels, avg(logerror) AS mean_logerror,
       avg(abs(logerror)) AS mean_abs_logerror, min(logerror) AS min_logerror, max(logerror) AS max_logerror
FROM s GROUP BY month
