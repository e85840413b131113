-- Valuation error per county code (first 4 characters of the census block) and sale month.
WITH s AS (SELECT DISTINCT * FROM parcel_sales)
SELECT substring(p.rawcensustractandblock, 1, 4) AS region, strftime(s.transactiondate, '%Y-%m') AS month,
       count(*)::BIGINT AS sales, avg(s.logerror) AS mean_logerror, avg(abs(s.logerror)) AS mean_abs_logerror
FROM s LEFT JOIN parcels p ON s.parcelid = p.parcelid
GROUP BY 1, 2
