-- Each training listing's manager's class shares over the other folds (fold = listing_id mod 5).
WITH tr AS (
  SELECT listing_id, manager_id, interest_level, (listing_id % 5) AS fold
  FROM listings WHERE interest_level IN ('low', 'medium', 'high')
),
oof AS (
  SELECT t.listing_id, t.fold,
         (SELECT count(*) FILTER (WHERE o.interest_level = 'low')::DOUBLE / nullif(count(*), 0) FROM tr o
           WHERE o.manager_id = t.manager_id AND o.fold <> t.fold) AS manager_low,
         (SELECT count(*) FILTER (WHERE o.interest_level = 'medium')::DOUBLE / nullif(count(*), 0) FROM tr o
           WHERE o.manager_id = t.manager_id AND o.fold <> t.fold) AS manager_medium,
         (SELECT count(*) FILTER (WHERE o.interest_level = 'high')::DOUBLE / nullif(count(*), 0) FROM tr o
           WHERE o.manager_id = t.manager_id AND o.fold <> t.fold) AS manager_high
  FROM tr t
)
SELECT listing_id::BIGINT AS listing_id, fold::INTEGER AS fold, manager_low, manager_medium, manager_high FROM oof
