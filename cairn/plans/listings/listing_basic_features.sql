-- Room, text, address and list features of every listing.
WITH b AS (
  SELECT *, length(description) AS chars,
         length(description) - length(replace(description, '!', '')) AS exclaim,
         length(regexp_replace(description, '[^\p{Lu}]', '', 'g')) AS upper_case
  FROM listings
)
SELECT listing_id::BIGINT AS listing_id,
       CASE WHEN bedrooms = 0 THEN NULL ELSE price::DOUBLE / bedrooms END AS price_t,
       (bedrooms + bathrooms)::DOUBLE AS room_sum,
       (bathrooms <> floor(bathrooms))::INTEGER AS halfbr,
       (bedrooms > 4)::INTEGER AS toobig,
       chars::INTEGER AS chars,
       len(string_split(description, ' '))::INTEGER AS words,
       exclaim::INTEGER AS exclaim,
       100.0 * exclaim / nullif(chars, 0) AS shock,
       ((chars - length(replace(description, '<br /><br />', ''))) // 12)::INTEGER AS num_lines,
       contains(description, '@')::INTEGER AS num_email,
       upper_case::INTEGER AS upper_case,
       100.0 * upper_case / nullif(chars, 0) AS upper_percent,
       levenshtein(street_address, display_address)::INTEGER AS address_distance,
       len(photos)::INTEGER AS num_photos,
       len(features)::INTEGER AS num_features,
       (len(photos) = 0)::INTEGER AS nophoto,
       (len(list_filter(features, lambda x: lower(x) = 'elevator')) > 0)::INTEGER AS elevator
FROM b
