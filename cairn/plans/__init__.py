"""Jobs per domain: baskets, listings, parcels and question pairs."""
