-- Dense code-point-order codes of address, manager and building strings; interest as a class number.
SELECT listing_id::BIGINT AS listing_id,
       (dense_rank() OVER (ORDER BY display_address) - 1)::INTEGER AS display_address_code,
       (dense_rank() OVER (ORDER BY manager_id) - 1)::INTEGER AS manager_id_code,
       (dense_rank() OVER (ORDER BY building_id) - 1)::INTEGER AS building_id_code,
       (dense_rank() OVER (ORDER BY street_address) - 1)::INTEGER AS street_address_code,
       (CASE interest_level WHEN 'high' THEN 0 WHEN 'medium' THEN 1 WHEN 'low' THEN 2 END)::INTEGER AS label
FROM listings
