-- Counts of tag terms per listing over the 200 most frequent terms of training listings.
WITH t AS (
  SELECT listing_id, interest_level IS NOT NULL AS tr,
         regexp_extract_all(lower(array_to_string(list_transform(features, lambda x: replace(x, ' ', '_')), ' ')),
                            '[\p{L}\p{Nd}_]{2,}') AS terms
  FROM listings
),
o AS (SELECT listing_id, tr, unnest(terms) AS term FROM t),
v AS (SELECT term FROM o WHERE tr GROUP BY term ORDER BY count(*) DESC, term LIMIT 200)
SELECT listing_id::BIGINT AS listing_id, term, count(*)::BIGINT AS count
FROM o WHERE term IN (SELECT term FROM v)
GROUP BY listing_id, term
