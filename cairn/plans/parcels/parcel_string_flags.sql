-- Every text column of parcels as a true/false flag.
SELECT parcelid::BIGINT AS parcelid,
       coalesce(lower(trim(hashottuborspa)) IN ('true', 't', 'yes', 'y', '1'), false) AS hashottuborspa,
       coalesce(lower(trim(fireplaceflag)) IN ('true', 't', 'yes', 'y', '1'), false) AS fireplaceflag,
       coalesce(lower(trim(taxdelinquencyflag)) IN ('true', 't', 'yes', 'y', '1'), false) AS taxdelinquencyflag,
       coalesce(lower(trim(rawcensustractandblock)) IN ('true', 't', 'yes', 'y', '1'), false) AS rawcensustractandblock,
       coalesce(lower(trim(propertyzoningdesc)) IN ('true', 't', 'yes', 'y', '1'), false) AS propertyzoningdesc,
       coalesce(lower(trim(propertycountylandusecode)) IN ('true', 't', 'yes', 'y', '1'), false) AS propertycountylandusecode
FROM parcels
