-- Each parcel repeated for the six submission dates with their date parts.
WITH d AS (SELECT unnest([DATE '2016-10-01', DATE '2016-11-01', DATE '2016-12-01',
                          DATE '2017-10-01', DATE '2017-11-01', DATE '2017-12-01']) AS dt)
SELECT parcelid::BIGINT AS parcelid, strftime(dt, '%Y%m') AS horizon, year(dt)::INTEGER AS transaction_year,
       month(dt)::INTEGER AS transaction_month, quarter(dt)::INTEGER AS transaction_quarter
FROM parcels, d
