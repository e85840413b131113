-- Mean class probabilities over models per scored listing, divided by the row sum and
-- calibrated 20 times to the test priors (written out round by round).
WITH s AS (
  SELECT DISTINCT * FROM listing_submissions
  WHERE listing_id IN (SELECT listing_id FROM listings WHERE interest_level IS NULL)
),
m AS (
  SELECT listing_id,
         avg(CASE WHEN NOT (low)::VARCHAR ILIKE '%nan' THEN low END) AS low,
         avg(CASE WHEN NOT (medium)::VARCHAR ILIKE '%nan' THEN medium END) AS medium,
         avg(CASE WHEN NOT (high)::VARCHAR ILIKE '%nan' THEN high END) AS high
  FROM s GROUP BY listing_id
),
c0 AS (SELECT listing_id, low / (low + medium + high) AS low, medium / (low + medium + high) AS medium,
              high / (low + medium + high) AS high FROM m),
c1 AS (
  SELECT listing_id, low * r_low / (low * r_low + medium * r_medium + high * r_high) AS low, medium * r_medium / (low * r_low + medium * r_medium + high * r_high) AS medium, high * r_high / (low * r_low + medium * r_medium + high * r_high) AS high
  FROM (SELECT *, 0.69195995 / avg(low) OVER () AS r_low, 0.23108864 / avg(medium) OVER () AS r_medium, 0.07695141 / avg(high) OVER () AS r_high FROM c0)
),
c2 AS (
  SELECT listing_id, low * r_low / (low * r_low + medium * r_medium + high * r_high) AS low, medium * r_medium / (low * r_low + medium * r_medium + high * r_high) AS medium, high * r_high / (low * r_low + medium * r_medium + high * r_high) AS high
  FROM (SELECT *, 0.69195995 / avg(low) OVER () AS r_low, 0.23108864 / avg(medium) OVER () AS r_medium, 0.07695141 / avg(high) OVER () AS r_high FROM c1)
),
c3 AS (
  SELECT listing_id, low * r_low / (low * r_low + medium * r_medium + high * r_high) AS low, medium * r_medium / (low * r_low + medium * r_medium + high * r_high) AS medium, high * r_high / (low * r_low + medium * r_medium + high * r_high) AS high
  FROM (SELECT *, 0.69195995 / avg(low) OVER () AS r_low, 0.23108864 / avg(medium) OVER () AS r_medium, 0.07695141 / avg(high) OVER () AS r_high FROM c2)
),
c4 AS (
  SELECT listing_id, low * r_low / (low * r_low + medium * r_medium + high * r_high) AS low, medium * r_medium / (low * r_low + medium * r_medium + high * r_high) AS medium, high * r_high / (low * r_low + medium * r_medium + high * r_high) AS high
  FROM (SELECT *, 0.69195995 / avg(low) OVER () AS r_low, 0.23108864 / avg(medium) OVER () AS r_medium, 0.07695141 / avg(high) OVER () AS r_high FROM c3)
),
c5 AS (
  SELECT listing_id, low * r_low / (low * r_low + medium * r_medium + high * r_high) AS low, medium * r_medium / (low * r_low + medium * r_medium + high * r_high) AS medium, high * r_high / (low * r_low + medium * r_medium + high * r_high) AS high
  FROM (SELECT *, 0.69195995 / avg(low) OVER () AS r_low, 0.23108864 / avg(medium) OVER () AS r_medium, 0.07695141 / avg(high) OVER () AS r_high FROM c4)
),
c6 AS (
  SELECT listing_id, low * r_low / (low * r_low + medium * r_medium + high * r_high) AS low, medium * r_medium / (low * r_low + medium * r_medium + high * r_high) AS medium, high * r_high / (low * r_low + medium * r_medium + high * r_high) AS high
  FROM (SELECT *, 0.69195995 / avg(low) OVER () AS r_low, 0.23108864 / avg(medium) OVER () AS r_medium, 0.07695141 / avg(high) OVER () AS r_high FROM c5)
),
c7 AS (
  SELECT listing_id, low * r_low / (low * r_low + medium * r_medium + high * r_high) AS low, medium * r_medium / (low * r_low + medium * r_medium + high * r_high) AS medium, high * r_high / (low * r_low + medium * r_medium + high * r_high) AS high
  FROM (SELECT *, 0.69195995 / avg(low) OVER () AS r_low, 0.23108864 / avg(medium) OVER () AS r_medium, 0.07695141 / avg(high) OVER () AS r_high FROM c6)
),
c8 AS (
  SELECT listing_id, low * r_low / (low * r_low + medium * r_medium + high * r_high) AS low, medium * r_medium / (low * r_low + medium * r_medium + high * r_high) AS medium, high * r_high / (low * r_low + medium * r_medium + high * r_high) AS high
  FROM (SELECT *, 0.69195995 / avg(low) OVER () AS r_low, 0.23108864 / avg(medium) OVER () AS r_medium, 0.07695141 / avg(high) OVER () AS r_high FROM c7)
),
c9 AS (
  SELECT listing_id, low * r_low / (low * r_low + medium * r_medium + high * r_high) AS low, medium * r_medium / (low * r_low + medium * r_medium + high * r_high) AS medium, high * r_high / (low * r_low + medium * r_medium + high * r_high) AS high
  FROM (SELECT *, 0.69195995 / avg(low) OVER () AS r_low, 0.23108864 / avg(medium) OVER () AS r_medium, 0.07695141 / avg(high) OVER () AS r_high FROM c8)
),
c10 AS (
  SELECT listing_id, low * r_low / (low * r_low + medium * r_medium + high * r_high) AS low, medium * r_medium / (low * r_low + medium * r_medium + high * r_high) AS medium, high * r_high / (low * r_low + medium * r_medium + high * r_high) AS high
  FROM (SELECT *, 0.69195995 / avg(low) OVER () AS r_low, 0.23108864 / avg(medium) OVER () AS r_medium, 0.07695141 / avg(high) OVER () AS r_high FROM c9)
),
c11 AS (
  SELECT listing_id, low * r_low / (low * r_low + medium * r_medium + high * r_high) AS low, medium * r_medium / (low * r_low + medium * r_medium + high * r_high) AS medium, high * r_high / (low * r_low + medium * r_medium + high * r_high) AS high
  FROM (SELECT *, 0.69195995 / avg(low) OVER () AS r_low, 0.23108864 / avg(medium) OVER () AS r_medium, 0.07695141 / avg(high) OVER () AS r_high FROM c10)
),
c12 AS (
  SELECT listing_id, low * r_low / (low * r_low + medium * r_medium + high * r_high) AS low, medium * r_medium / (low * r_low + medium * r_medium + high * r_high) AS medium, high * r_high / (low * r_low + medium * r_medium + high * r_high) AS high
  FROM (SELECT *, 0.69195995 / avg(low) OVER () AS r_low, 0.23108864 / avg(medium) OVER () AS r_medium, 0.07695141 / avg(high) OVER () AS r_high FROM c11)
),
c13 AS (
  SELECT listing_id, low * r_low / (low * r_low + medium * r_medium + high * r_high) AS low, medium * r_medium / (low * r_low + medium * r_medium + high * r_high) AS medium, high * r_high / (low * r_low + medium * r_medium + high * r_high) AS high
  FROM (SELECT *, 0.69195995 / avg(low) OVER () AS r_low, 0.23108864 / avg(medium) OVER () AS r_medium, 0.07695141 / avg(high) OVER () AS r_high FROM c12)
),
c14 AS (
  SELECT listing_id, low * r_low / (low * r_low + medium * r_medium + high * r_high) AS low, medium * r_medium / (low * r_low + medium * r_medium + high * r_high) AS medium, high * r_high / (low * r_low + medium * r_medium + high * r_high) AS high
  FROM (SELECT *, 0.69195995 / avg(low) OVER () AS r_low, 0.23108864 / avg(medium) OVER () AS r_medium, 0.07695141 / avg(high) OVER () AS r_high FROM c13)
),
c15 AS (
  SELECT listing_id, low * r_low / (low * r_low + medium * r_medium + high * r_high) AS low, medium * r_medium / (low * r_low + medium * r_medium + high * r_high) AS medium, high * r_high / (low * r_low + medium * r_medium + high * r_high) AS high
  FROM (SELECT *, 0.69195995 / avg(low) OVER () AS r_low, 0.23108864 / avg(medium) OVER () AS r_medium, 0.07695141 / avg(high) OVER () AS r_high FROM c14)
),
c16 AS (
  SELECT listing_id, low * r_low / (low * r_low + medium * r_medium + high * r_high) AS low, medium * r_medium / (low * r_low + medium * r_medium + high * r_high) AS medium, high * r_high / (low * r_low + medium * r_medium + high * r_high) AS high
  FROM (SELECT *, 0.69195995 / avg(low) OVER () AS r_low, 0.23108864 / avg(medium) OVER () AS r_medium, 0.07695141 / avg(high) OVER () AS r_high FROM c15)
),
c17 AS (
  SELECT listing_id, low * r_low / (low * r_low + medium * r_medium + high * r_high) AS low, medium * r_medium / (low * r_low + medium * r_medium + high * r_high) AS medium, high * r_high / (low * r_low + medium * r_medium + high * r_high) AS high
  FROM (SELECT *, 0.69195995 / avg(low) OVER () AS r_low, 0.23108864 / avg(medium) OVER () AS r_medium, 0.07695141 / avg(high) OVER () AS r_high FROM c16)
),
c18 AS (
  SELECT listing_id, low * r_low / (low * r_low + medium * r_medium + high * r_high) AS low, medium * r_medium / (low * r_low + medium * r_medium + high * r_high) AS medium, high * r_high / (low * r_low + medium * r_medium + high * r_high) AS high
  FROM (SELECT *, 0.69195995 / avg(low) OVER () AS r_low, 0.23108864 / avg(medium) OVER () AS r_medium, 0.07695141 / avg(high) OVER () AS r_high FROM c17)
),
c19 AS (
  SELECT listing_id, low * r_low / (low * r_low + medium * r_medium + high * r_high) AS low, medium * r_medium / (low * r_low + medium * r_medium + high * r_high) AS medium, high * r_high / (low * r_low + medium * r_medium + high * r_high) AS high
  FROM (SELECT *, 0.69195995 / avg(low) OVER () AS r_low, 0.23108864 / avg(medium) OVER () AS r_medium, 0.07695141 / avg(high) OVER () AS r_high FROM c18)
),
c20 AS (
  SELECT listing_id, low * r_low / (low * r_low + medium * r_medium + high * r_high) AS low, medium * r_medium / (low * r_low + medium * r_medium + high * r_high) AS medium, high * r_high / (low * r_low + medium * r_medium + high * r_high) AS high
  FROM (SELECT *, 0.69195995 / avg(low) OVER () AS r_low, 0.23108864 / avg(medium) OVER () AS r_medium, 0.07695141 / avg(high) OVER () AS r_high FROM c19)
)
SELECT listing_id::BIGINT AS listing_id, low, medium, high FROM c20
