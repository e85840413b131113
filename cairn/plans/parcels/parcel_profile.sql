-- Type, nulls, non-finite values and distinct values of every parcels column.
SELECT column_name, data_type, rows::BIGINT AS rows, nulls::BIGINT AS nulls, nonfinite::BIGINT AS nonfinite,
       distinct_values::BIGINT AS distinct_values
FROM (
  SELECT 'bedroomcnt' AS column_name, 'float' AS data_type, count(*) AS rows, count(*) - count(bedroomcnt) AS nulls, count(*) FILTER (WHERE (bedroomcnt)::VARCHAR ILIKE '%nan' OR (bedroomcnt)::VARCHAR ILIKE '%inf') AS nonfinite, count(DISTINCT bedroomcnt) AS distinct_values FROM parcels
  UNION ALL SELECT 'parcelid', 'bigint', count(*), count(*) - count(parcelid), 0, count(DISTINCT parcelid) FROM parcels
  UNION ALL SELECT 'bathroomcnt' AS column_name, 'float' AS data_type, count(*) AS rows, count(*) - count(bathroomcnt) AS nulls, count(*) FILTER (WHERE (bathroomcnt)::VARCHAR ILIKE '%nan' OR (bathroomcnt)::VARCHAR ILIKE '%inf') AS nonfinite, count(DISTINCT bathroomcnt) AS distinct_values FROM parcels
  UNION ALL SELECT 'latitude' AS column_name, 'float' AS data_type, count(*) AS rows, count(*) - count(latitude) AS nulls, count(*) FILTER (WHERE (latitude)::VARCHAR ILIKE '%nan' OR (latitude)::VARCHAR ILIKE '%inf') AS nonfinite, count(DISTINCT latitude) AS distinct_values FROM parcels
  UNION ALL SELECT 'longitude' AS column_name, 'float' AS data_type, count(*) AS rows, count(*) - count(longitude) AS nulls, count(*) FILTER (WHERE (longitude)::VARCHAR ILIKE '%nan' OR (longitude)::VARCHAR ILIKE '%inf') AS nonfinite, count(DISTINCT longitude) AS distinct_values FROM parcels
  UNION ALL SELECT 'regionidcity' AS column_name, 'float' AS data_type, count(*) AS rows, count(*) - count(regionidcity) AS nulls, count(*) FILTER (WHERE (regionidcity)::VARCHAR ILIKE '%nan' OR (regionidcity)::VARCHAR ILIKE '%inf') AS nonfinite, count(DISTINCT regionidcity) AS distinct_values FROM parcels
  UNION ALL SELECT 'yearbuilt' AS column_name, 'float' AS data_type, count(*) AS rows, count(*) - count(yearbuilt) AS nulls, count(*) FILTER (WHERE (yearbuilt)::VARCHAR ILIKE '%nan' OR (yearbuilt)::VARCHAR ILIKE '%inf') AS nonfinite, count(DISTINCT yearbuilt) AS distinct_values FROM parcels
  UNION ALL SELECT 'fireplacecnt' AS column_name, 'float' AS data_type, count(*) AS rows, count(*) - count(fireplacecnt) AS nulls, count(*) FILTER (WHERE (fireplacecnt)::VARCHAR ILIKE '%nan' OR (fireplacecnt)::VARCHAR ILIKE '%inf') AS nonfinite, count(DISTINCT fireplacecnt) AS distinct_values FROM parcels
  UNION ALL SELECT 'calculatedfinishedsquarefeet' AS column_name, 'float' AS data_type, count(*) AS rows, count(*) - count(calculatedfinishedsquarefeet) AS nulls, count(*) FILTER (WHERE (calculatedfinishedsquarefeet)::VARCHAR ILIKE '%nan' OR (calculatedfinishedsquarefeet)::VARCHAR ILIKE '%inf') AS nonfinite, count(DISTINCT calculatedfinishedsquarefeet) AS distinct_values FROM parcels
  UNION ALL SELECT 'lotsizesquarefeet' AS column_name, 'float' AS data_type, count(*) AS rows, count(*) - count(lotsizesquarefeet) AS nulls, count(*) FILTER (WHERE (lotsizesquarefeet)::VARCHAR ILIKE '%nan' OR (lotsizesquarefeet)::VARCHAR ILIKE '%inf') AS nonfinite, count(DISTINCT lotsizesquarefeet) AS distinct_values FROM parcels
  UNION ALL SELECT 'garagecarcnt' AS column_name, 'float' AS data_type, count(*) AS rows, count(*) - count(garagecarcnt) AS nulls, count(*) FILTER (WHERE (garagecarcnt)::VARCHAR ILIKE '%nan' OR (garagecarcnt)::VARCHAR ILIKE '%inf') AS nonfinite, count(DISTINCT garagecarcnt) AS distinct_values FROM parcels
  UNION ALL SELECT 'taxamount' AS column_name, 'float' AS data_type, count(*) AS rows, count(*) - count(taxamount) AS nulls, count(*) FILTER (WHERE (taxamount)::VARCHAR ILIKE '%nan' OR (taxamount)::VARCHAR ILIKE '%inf') AS nonfinite, count(DISTINCT taxamount) AS distinct_values FROM parcels
  UNION ALL SELECT 'hashottuborspa', 'string', count(*), count(*) - count(hashottuborspa), 0, count(DISTINCT hashottuborspa) FROM parcels
  UNION ALL SELECT 'fireplaceflag', 'string', count(*), count(*) - count(fireplaceflag), 0, count(DISTINCT fireplaceflag) FROM parcels
  UNION ALL SELECT 'taxdelinquencyflag', 'string', count(*), count(*) - count(taxdelinquencyflag), 0, count(DISTINCT taxdelinquencyflag) FROM parcels
  UNION ALL SELECT 'rawcensustractandblock', 'string', count(*), count(*) - count(rawcensustractandblock), 0, count(DISTINCT rawcensustractandblock) FROM parcels
  UNION ALL SELECT 'propertyzoningdesc', 'string', count(*), count(*) - count(propertyzoningdesc), 0, count(DISTINCT propertyzoningdesc) FROM parcels
  UNION ALL SELECT 'propertycountylandusecode', 'string', count(*), count(*) - count(propertycountylandusecode), 0, count(DISTINCT propertycountylandusecode) FROM parcels
)
