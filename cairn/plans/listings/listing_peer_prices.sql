-- Each listing's price next to those of its manager's, its building's and equally large listings.
SELECT listing_id, price,
       count(price) OVER m AS _manager_id_count_by_price, avg(price) OVER m AS _manager_id_mean_by_price,
       median(price) OVER m AS _manager_id_median_by_price,
       count(price) OVER b AS _building_id_count_by_price, avg(price) OVER b AS _building_id_mean_by_price,
       median(price) OVER b AS _building_id_median_by_price,
       count(price) OVER r AS _bedroomsbathrooms_count_by_price, avg(price) OVER r AS _bedroomsbathrooms_mean_by_price,
       median(price) OVER r AS _bedroomsbathrooms_median_by_price
FROM listings
WINDOW m AS (PARTITION BY manager_id), b AS (PARTITION BY building_id), r AS (PARTITION BY bedrooms, bathrooms)
