-- Ten equal-width, right-closed bins of taxamount across its range.
WITH r AS (SELECT min(taxamount)::DOUBLE AS lo, max(taxamount)::DOUBLE AS hi FROM parcels)
SELECT parcelid::BIGINT AS parcelid,
       (CASE WHEN taxamount IS NULL THEN NULL WHEN r.hi = r.lo THEN 0
             ELSE len(list_filter(list_transform(range(1, 10), lambda i: r.lo + i * (r.hi - r.lo) / 10),
                                  lambda e: e < taxamount::DOUBLE)) END)::INTEGER AS bin
FROM parcels, r
