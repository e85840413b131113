-- Sublinear weights of long words and word pairs over a vocabulary of the listings to score:
-- terms in at least 20 of them, the 50 with the highest total count; rows L2-normalised.
WITH d AS (
  SELECT listing_id, interest_level IS NULL AS sc,
         strip_accents(lower(CASE WHEN length(description) > 2 THEN description ELSE 'nulldesc' END)) AS text
  FROM listings
),
tk AS (SELECT listing_id, sc, regexp_extract_all(text, '[\p{L}\p{Nd}_]{16,}') AS tokens FROM d),
tm AS (
  SELECT listing_id, sc,
         list_concat(tokens, list_transform(range(1, len(tokens)), lambda i: tokens[i] || ' ' || tokens[i + 1])) AS terms
  FROM tk
),
o AS (SELECT listing_id, sc, unnest(terms) AS term FROM tm),
pd AS (SELECT listing_id, sc, term, count(*) AS tf FROM o GROUP BY listing_id, sc, term),
v AS (
  SELECT term FROM pd WHERE sc GROUP BY term HAVING count(*) >= 20
  ORDER BY sum(tf) DESC, term LIMIT 50
),
w AS (SELECT listing_id, term, 1 + ln(tf) AS w FROM pd WHERE term IN (SELECT term FROM v))
SELECT listing_id::BIGINT AS listing_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY listing_id)) AS weight FROM w
