-- Mean absolute error of each model's month predictions against that month's sales.
WITH s AS (SELECT DISTINCT * FROM parcel_submissions),
v AS (
  SELECT model, parcelid, '201610' AS month, CASE WHEN (m201610)::VARCHAR ILIKE '%nan' THEN NULL ELSE m201610 END AS x FROM s
  UNION ALL SELECT model, parcelid, '201611' AS month, CASE WHEN (m201611)::VARCHAR ILIKE '%nan' THEN NULL ELSE m201611 END AS x FROM s
  UNION ALL SELECT model, parcelid, '201612' AS month, CASE WHEN (m201612)::VARCHAR ILIKE '%nan' THEN NULL ELSE m201612 END AS x FROM s
  UNION ALL SELECT model, parcelid, '201710' AS month, CASE WHEN (m201710)::VARCHAR ILIKE '%nan' THEN NULL ELSE m201710 END AS x FROM s
  UNION ALL SELECT model, parcelid, '201711' AS month, CASE WHEN (m201711)::VARCHAR ILIKE '%nan' THEN NULL ELSE m201711 END AS x FROM s
  UNION ALL SELECT model, parcelid, '201712' AS month, CASE WHEN (m201712)::VARCHAR ILIKE '%nan' THEN NULL ELSE m201712 END AS x FROM s
),
t AS (SELECT DISTINCT * FROM parcel_sales),
j AS (
  SELECT v.model, v.month, abs(t.logerror - v.x) AS err
  FROM t JOIN v ON t.parcelid = v.parcelid AND strftime(t.transactiondate, '%Y%m') = v.month
)
SELECT model, month, count(err)::BIGINT AS pairs, avg(err) AS mae FROM j GROUP BY model, month HAVING count(err) > 0
