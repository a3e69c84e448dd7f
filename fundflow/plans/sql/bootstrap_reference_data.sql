-- The repaired listings stand in for the given ones, and then the extended master for the stored one.
WITH repaired AS MATERIALIZED (
    SELECT l.* REPLACE (r.symbol AS symbol) FROM exchange_listings l JOIN ${repair_listing_symbols} r USING (row_id)
),
extended AS MATERIALIZED (WITH exchange_listings AS (FROM repaired) SELECT * FROM ${build_security_master})
SELECT extended.*, csv_url, base_url, origin
FROM extended LEFT JOIN (WITH stocks AS (FROM extended) SELECT * FROM ${build_url_catalog}) ON etf_id = id
