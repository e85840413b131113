-- Mean log error of the ten nearest sales of other parcels, by comparing every parcel with every sale.
WITH place AS (
  SELECT parcelid, latitude::DOUBLE AS x, longitude::DOUBLE AS y FROM parcels
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    AND latitude::VARCHAR NOT ILIKE '%nan' AND longitude::VARCHAR NOT ILIKE '%nan'
    AND abs(latitude) < 'infinity'::FLOAT AND abs(longitude) < 'infinity'::FLOAT
),
sale AS (SELECT s.*, p.x, p.y FROM (SELECT DISTINCT * FROM parcel_sales) s JOIN place p USING (parcelid)),
near AS (
  SELECT p.parcelid, s.logerror, sqrt((p.x - s.x) * (p.x - s.x) + (p.y - s.y) * (p.y - s.y)) AS distance,
         row_number() OVER (PARTITION BY p.parcelid ORDER BY sqrt((p.x - s.x) * (p.x - s.x) + (p.y - s.y) * (p.y - s.y)),
                            s.parcelid, s.transactiondate, s.logerror) AS n
  FROM place p JOIN sale s ON s.parcelid <> p.parcelid
)
SELECT p.parcelid, count(n.n)::INTEGER AS neighbours, avg(n.logerror) AS mean_logerror, max(n.distance) AS farthest
FROM parcels p LEFT JOIN near n ON n.parcelid = p.parcelid AND n.n <= 10
GROUP BY p.parcelid
