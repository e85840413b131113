-- Number of listings sharing each exact address, manager and building value.
SELECT listing_id::BIGINT AS listing_id,
       count(*) OVER (PARTITION BY display_address)::BIGINT AS display_address_count,
       count(*) OVER (PARTITION BY manager_id)::BIGINT AS manager_id_count,
       count(*) OVER (PARTITION BY building_id)::BIGINT AS building_id_count,
       count(*) OVER (PARTITION BY street_address)::BIGINT AS street_address_count
FROM listings
