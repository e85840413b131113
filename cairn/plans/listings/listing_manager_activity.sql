-- Listings, median price and interest shares per manager and month.
SELECT manager_id, year(created) || '_' || month(created) AS year_month, count(*) AS listings, median(price) AS median_price,
       count(*) FILTER (interest_level IN ('low', 'medium', 'high')) AS labelled,
       count(*) FILTER (interest_level = 'low') / nullif(labelled, 0) AS low_share,
       count(*) FILTER (interest_level = 'medium') / nullif(labelled, 0) AS medium_share,
       count(*) FILTER (interest_level = 'high') / nullif(labelled, 0) AS high_share
FROM listings GROUP BY ALL
