-- Each model's probabilities on scored listings, divided by the row sum and calibrated
-- 20 times to the test priors within the model (written out round by round).
WITH s AS (
  SELECT DISTINCT * FROM listing_submissions
  WHERE listing_id IN (SELECT listing_id FROM listings WHERE interest_level IS NULL)
    AND NOT (low IS NULL OR medium IS NULL OR high IS NULL OR (low)::VARCHAR ILIKE '%nan' OR (medium)::VARCHAR ILIKE '%nan' OR (high)::VARCHAR ILIKE '%nan')
),
c0 AS (SELECT model, listing_id, low / (low + medium + high) AS low, medium / (low + medium + high) AS medium,
              high / (low + medium + high) AS high FROM s),
c1 AS (
  SELECT model, listing_id, low * r_low / (low * r_low + medium * r_medium + high * r_high) AS low, medium * r_medium / (low * r_low + medium * r_medium + high * r_high) AS medium, high * r_high / (low * r_low + medium * r_medium + high * r_high) AS high
  FROM (SELECT *, 0.69195995 / avg(low) OVER (PARTITION BY model) AS r_low, 0.23108864 / avg(medium) OVER (PARTITION BY model) AS r_medium, 0.07695141 / avg(high) OVER (PARTITION BY model) AS r_high FROM c0)
),
c2 AS (
  SELECT model, listing_id, low * r_low / (low * r_low + medium * r_medium + high * r_high) AS low, medium * r_medium / (low * r_low + medium * r_medium + high * r_high) AS medium, high * r_high / (low * r_low + medium * r_medium + high * r_high) AS high
  FROM (SELECT *, 0.69195995 / avg(low) OVER (PARTITION BY model) AS r_low, 0.23108864 / avg(medium) OVER (PARTITION BY model) AS r_medium, 0.07695141 / avg(high) OVER (PARTITION BY model) AS r_high FROM c1)
),
c3 AS (
  SELECT model, listing_id, low * r_low / (low * r_low + medium * r_medium + high * r_high) AS low, medium * r_medium / (low * r_low + medium * r_medium + high * r_high) AS medium, high * r_high / (low * r_low + medium * r_medium + high * r_high) AS high
  FROM (SELECT *, 0.69195995 / avg(low) OVER (PARTITION BY model) AS r_low, 0.23108864 / avg(medium) OVER (PARTITION BY model) AS r_medium, 0.07695141 / avg(high) OVER (PARTITION BY model) AS r_high FROM c2)
),
c4 AS (
  SELECT model, listing_id, low * r_low / (low * r_low + medium * r_medium + high * r_high) AS low, medium * r_medium / (low * r_low + medium * r_medium + high * r_high) AS medium, high * r_high / (low * r_low + medium * r_medium + high * r_high) AS high
  FROM (SELECT *, 0.69195995 / avg(low) OVER (PARTITION BY model) AS r_low, 0.23108864 / avg(medium) OVER (PARTITION BY model) AS r_medium, 0.07695141 / avg(high) OVER (PARTITION BY model) AS r_high FROM c3)
),
c5 AS (
  SELECT model, listing_id, low * r_low / (low * r_low + medium * r_medium + high * r_high) AS low, medium * r_medium / (low * r_low + medium * r_medium + high * r_high) AS medium, high * r_high / (low * r_low + medium * r_medium + high * r_high) AS high
  FROM (SELECT *, 0.69195995 / avg(low) OVER (PARTITION BY model) AS r_low, 0.23108864 / avg(medium) OVER (PARTITION BY model) AS r_medium, 0.07695141 / avg(high) OVER (PARTITION BY model) AS r_high FROM c4)
),
c6 AS (
  SELECT model, listing_id, low * r_low / (low * r_low + medium * r_medium + high * r_high) AS low, medium * r_medium / (low * r_low + medium * r_medium + high * r_high) AS medium, high * r_high / (low * r_low + medium * r_medium + high * r_high) AS high
  FROM (SELECT *, 0.69195995 / avg(low) OVER (PARTITION BY model) AS r_low, 0.23108864 / avg(medium) OVER (PARTITION BY model) AS r_medium, 0.07695141 / avg(high) OVER (PARTITION BY model) AS r_high FROM c5)
),
c7 AS (
  SELECT model, listing_id, low * r_low / (low * r_low + medium * r_medium + high * r_high) AS low, medium * r_medium / (low * r_low + medium * r_medium + high * r_high) AS medium, high * r_high / (low * r_low + medium * r_medium + high * r_high) AS high
  FROM (SELECT *, 0.69195995 / avg(low) OVER (PARTITION BY model) AS r_low, 0.23108864 / avg(medium) OVER (PARTITION BY model) AS r_medium, 0.07695141 / avg(high) OVER (PARTITION BY model) AS r_high FROM c6)
),
c8 AS (
  SELECT model, listing_id, low * r_low / (low * r_low + medium * r_medium + high * r_high) AS low, medium * r_medium / (low * r_low + medium * r_medium + high * r_high) AS medium, high * r_high / (low * r_low + medium * r_medium + high * r_high) AS high
  FROM (SELECT *, 0.69195995 / avg(low) OVER (PARTITION BY model) AS r_low, 0.23108864 / avg(medium) OVER (PARTITION BY model) AS r_medium, 0.07695141 / avg(high) OVER (PARTITION BY model) AS r_high FROM c7)
),
c9 AS (
  SELECT model, listing_id, low * r_low / (low * r_low + medium * r_medium + high * r_high) AS low, medium * r_medium / (low * r_low + medium * r_medium + high * r_high) AS medium, high * r_high / (low * r_low + medium * r_medium + high * r_high) AS high
  FROM (SELECT *, 0.69195995 / avg(low) OVER (PARTITION BY model) AS r_low, 0.23108864 / avg(medium) OVER (PARTITION BY model) AS r_medium, 0.07695141 / avg(high) OVER (PARTITION BY model) AS r_high FROM c8)
),
c10 AS (
  SELECT model, listing_id, low * r_low / (low * r_low + medium * r_medium + high * r_high) AS low, medium * r_medium / (low * r_low + medium * r_medium + high * r_high) AS medium, high * r_high / (low * r_low + medium * r_medium + high * r_high) AS high
  FROM (SELECT *, 0.69195995 / avg(low) OVER (PARTITION BY model) AS r_low, 0.23108864 / avg(medium) OVER (PARTITION BY model) AS r_medium, 0.07695141 / avg(high) OVER (PARTITION BY model) AS r_high FROM c9)
),
c11 AS (
  SELECT model, listing_id, low * r_low / (low * r_low + medium * r_medium + high * r_high) AS low, medium * r_medium / (low * r_low + medium * r_medium + high * r_high) AS medium, high * r_high / (low * r_low + medium * r_medium + high * r_high) AS high
  FROM (SELECT *, 0.69195995 / avg(low) OVER (PARTITION BY model) AS r_low, 0.23108864 / avg(medium) OVER (PARTITION BY model) AS r_medium, 0.07695141 / avg(high) OVER (PARTITION BY model) AS r_high FROM c10)
),
c12 AS (
  SELECT model, listing_id, low * r_low / (low * r_low + medium * r_medium + high * r_high) AS low, medium * r_medium / (low * r_low + medium * r_medium + high * r_high) AS medium, high * r_high / (low * r_low + medium * r_medium + high * r_high) AS high
  FROM (SELECT *, 0.69195995 / avg(low) OVER (PARTITION BY model) AS r_low, 0.23108864 / avg(medium) OVER (PARTITION BY model) AS r_medium, 0.07695141 / avg(high) OVER (PARTITION BY model) AS r_high FROM c11)
),
c13 AS (
  SELECT model, listing_id, low * r_low / (low * r_low + medium * r_medium + high * r_high) AS low, medium * r_medium / (low * r_low + medium * r_medium + high * r_high) AS medium, high * r_high / (low * r_low + medium * r_medium + high * r_high) AS high
  FROM (SELECT *, 0.69195995 / avg(low) OVER (PARTITION BY model) AS r_low, 0.23108864 / avg(medium) OVER (PARTITION BY model) AS r_medium, 0.07695141 / avg(high) OVER (PARTITION BY model) AS r_high FROM c12)
),
c14 AS (
  SELECT model, listing_id, low * r_low / (low * r_low + medium * r_medium + high * r_high) AS low, medium * r_medium / (low * r_low + medium * r_medium + high * r_high) AS medium, high * r_high / (low * r_low + medium * r_medium + high * r_high) AS high
  FROM (SELECT *, 0.69195995 / avg(low) OVER (PARTITION BY model) AS r_low, 0.23108864 / avg(medium) OVER (PARTITION BY model) AS r_medium, 0.07695141 / avg(high) OVER (PARTITION BY model) AS r_high FROM c13)
),
c15 AS (
  SELECT model, listing_id, low * r_low / (low * r_low + medium * r_medium + high * r_high) AS low, medium * r_medium / (low * r_low + medium * r_medium + high * r_high) AS medium, high * r_high / (low * r_low + medium * r_medium + high * r_high) AS high
  FROM (SELECT *, 0.69195995 / avg(low) OVER (PARTITION BY model) AS r_low, 0.23108864 / avg(medium) OVER (PARTITION BY model) AS r_medium, 0.07695141 / avg(high) OVER (PARTITION BY model) AS r_high FROM c14)
),
c16 AS (
  SELECT model, listing_id, low * r_low / (low * r_low + medium * r_medium + high * r_high) AS low, medium * r_medium / (low * r_low + medium * r_medium + high * r_high) AS medium, high * r_high / (low * r_low + medium * r_medium + high * r_high) AS high
  FROM (SELECT *, 0.69195995 / avg(low) OVER (PARTITION BY model) AS r_low, 0.23108864 / avg(medium) OVER (PARTITION BY model) AS r_medium, 0.07695141 / avg(high) OVER (PARTITION BY model) AS r_high FROM c15)
),
c17 AS (
  SELECT model, listing_id, low * r_low / (low * r_low + medium * r_medium + high * r_high) AS low, medium * r_medium / (low * r_low + medium * r_medium + high * r_high) AS medium, high * r_high / (low * r_low + medium * r_medium + high * r_high) AS high
  FROM (SELECT *, 0.69195995 / avg(low) OVER (PARTITION BY model) AS r_low, 0.23108864 / avg(medium) OVER (PARTITION BY model) AS r_medium, 0.07695141 / avg(high) OVER (PARTITION BY model) AS r_high FROM c16)
),
c18 AS (
  SELECT model, listing_id, low * r_low / (low * r_low + medium * r_medium + high * r_high) AS low, medium * r_medium / (low * r_low + medium * r_medium + high * r_high) AS medium, high * r_high / (low * r_low + medium * r_medium + high * r_high) AS high
  FROM (SELECT *, 0.69195995 / avg(low) OVER (PARTITION BY model) AS r_low, 0.23108864 / avg(medium) OVER (PARTITION BY model) AS r_medium, 0.07695141 / avg(high) OVER (PARTITION BY model) AS r_high FROM c17)
),
c19 AS (
  SELECT model, listing_id, low * r_low / (low * r_low + medium * r_medium + high * r_high) AS low, medium * r_medium / (low * r_low + medium * r_medium + high * r_high) AS medium, high * r_high / (low * r_low + medium * r_medium + high * r_high) AS high
  FROM (SELECT *, 0.69195995 / avg(low) OVER (PARTITION BY model) AS r_low, 0.23108864 / avg(medium) OVER (PARTITION BY model) AS r_medium, 0.07695141 / avg(high) OVER (PARTITION BY model) AS r_high FROM c18)
),
c20 AS (
  SELECT model, listing_id, low * r_low / (low * r_low + medium * r_medium + high * r_high) AS low, medium * r_medium / (low * r_low + medium * r_medium + high * r_high) AS medium, high * r_high / (low * r_low + medium * r_medium + high * r_high) AS high
  FROM (SELECT *, 0.69195995 / avg(low) OVER (PARTITION BY model) AS r_low, 0.23108864 / avg(medium) OVER (PARTITION BY model) AS r_medium, 0.07695141 / avg(high) OVER (PARTITION BY model) AS r_high FROM c19)
)
SELECT model, listing_id::BIGINT AS listing_id, low, medium, high,
       0.69195995 / avg(low) OVER (PARTITION BY model) AS ratio_low,
       0.23108864 / avg(medium) OVER (PARTITION BY model) AS ratio_medium,
       0.07695141 / avg(high) OVER (PARTITION BY model) AS ratio_high
FROM c20
