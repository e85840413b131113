-- Distinct sales left-joined to parcels, -0.21 < logerror < 0.27, with sale date parts.
WITH s AS (SELECT DISTINCT * FROM parcel_sales)
SELECT s.parcelid::BIGINT AS parcelid, s.logerror, s.transactiondate,
       year(s.transactiondate)::INTEGER AS transaction_year, month(s.transactiondate)::INTEGER AS transaction_month,
       quarter(s.transactiondate)::INTEGER AS transaction_quarter,
       p.bedroomcnt, p.bathroomcnt, p.latitude, p.longitude, p.regionidcity, p.yearbuilt, p.fireplacecnt, p.calculatedfinishedsquarefeet, p.lotsizesquarefeet, p.garagecarcnt, p.taxamount, p.hashottuborspa, p.fireplaceflag, p.taxdelinquencyflag, p.rawcensustractandblock, p.propertyzoningdesc, p.propertycountylandusecode
FROM s LEFT JOIN parcels p ON s.parcelid = p.parcelid
WHERE s.logerror > -0.21 AND s.logerror < 0.27
