-- Parcel records with every column kept; floats stay floats.
SELECT parcelid::BIGINT AS parcelid, bedroomcnt::FLOAT AS bedroomcnt, bathroomcnt::FLOAT AS bathroomcnt, latitude::FLOAT AS latitude, longitude::FLOAT AS longitude, regionidcity::FLOAT AS regionidcity, yearbuilt::FLOAT AS yearbuilt, fireplacecnt::FLOAT AS fireplacecnt, calculatedfinishedsquarefeet::FLOAT AS calculatedfinishedsquarefeet, lotsizesquarefeet::FLOAT AS lotsizesquarefeet, garagecarcnt::FLOAT AS garagecarcnt, taxamount::FLOAT AS taxamount, hashottuborspa, fireplaceflag, taxdelinquencyflag, rawcensustractandblock, propertyzoningdesc, propertycountylandusecode
FROM parcels
