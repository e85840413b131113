-- Fixed-weight blend of the xgb, lgb and ols submissions and a constant, per parcel and month.
WITH s AS (SELECT DISTINCT * FROM parcel_submissions WHERE model IN ('xgb', 'lgb', 'ols'))
SELECT parcelid::BIGINT AS ParcelId,
       0.055 * max(CASE WHEN model = 'ols' AND NOT (m201610)::VARCHAR ILIKE '%nan' THEN m201610 END) + 0.945 * ((0.4 / 0.945) * max(CASE WHEN model = 'xgb' AND NOT (m201610)::VARCHAR ILIKE '%nan' THEN m201610 END) + ((1 - 0.4 - 0.0056) / 0.945) * max(CASE WHEN model = 'lgb' AND NOT (m201610)::VARCHAR ILIKE '%nan' THEN m201610 END) + (0.0056 / 0.945) * 0.0115) AS "201610",
       0.055 * max(CASE WHEN model = 'ols' AND NOT (m201611)::VARCHAR ILIKE '%nan' THEN m201611 END) + 0.945 * ((0.4 / 0.945) * max(CASE WHEN model = 'xgb' AND NOT (m201611)::VARCHAR ILIKE '%nan' THEN m201611 END) + ((1 - 0.4 - 0.0056) / 0.945) * max(CASE WHEN model = 'lgb' AND NOT (m201611)::VARCHAR ILIKE '%nan' THEN m201611 END) + (0.0056 / 0.945) * 0.0115) AS "201611",
       0.055 * max(CASE WHEN model = 'ols' AND NOT (m201612)::VARCHAR ILIKE '%nan' THEN m201612 END) + 0.945 * ((0.4 / 0.945) * max(CASE WHEN model = 'xgb' AND NOT (m201612)::VARCHAR ILIKE '%nan' THEN m201612 END) + ((1 - 0.4 - 0.0056) / 0.945) * max(CASE WHEN model = 'lgb' AND NOT (m201612)::VARCHAR ILIKE '%nan' THEN m201612 END) + (0.0056 / 0.945) * 0.0115) AS "201612",
       0.055 * max(CASE WHEN model = 'ols' AND NOT (m201710)::VARCHAR ILIKE '%nan' THEN m201710 END) + 0.945 * ((0.4 / 0.945) * max(CASE WHEN model = 'xgb' AND NOT (m201710)::VARCHAR ILIKE '%nan' THEN m201710 END) + ((1 - 0.4 - 0.0056) / 0.945) * max(CASE WHEN model = 'lgb' AND NOT (m201710)::VARCHAR ILIKE '%nan' THEN m201710 END) + (0.0056 / 0.945) * 0.0115) AS "201710",
       0.055 * max(CASE WHEN model = 'ols' AND NOT (m201711)::VARCHAR ILIKE '%nan' THEN m201711 END) + 0.945 * ((0.4 / 0.945) * max(CASE WHEN model = 'xgb' AND NOT (m201711)::VARCHAR ILIKE '%nan' THEN m201711 END) + ((1 - 0.4 - 0.0056) / 0.945) * max(CASE WHEN model = 'lgb' AND NOT (m201711)::VARCHAR ILIKE '%nan' THEN m201711 END) + (0.0056 / 0.945) * 0.0115) AS "201711",
       0.055 * max(CASE WHEN model = 'ols' AND NOT (m201712)::VARCHAR ILIKE '%nan' THEN m201712 END) + 0.945 * ((0.4 / 0.945) * max(CASE WHEN model = 'xgb' AND NOT (m201712)::VARCHAR ILIKE '%nan' THEN m201712 END) + ((1 - 0.4 - 0.0056) / 0.945) * max(CASE WHEN model = 'lgb' AND NOT (m201712)::VARCHAR ILIKE '%nan' THEN m201712 END) + (0.0056 / 0.945) * 0.0115) AS "201712"
FROM s GROUP BY parcelid HAVING count(DISTINCT model) = 3
