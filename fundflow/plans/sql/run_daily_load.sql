-- The downloads stand in for the landed files, and then the extended history for the stored one.
WITH holdings_files AS MATERIALIZED (
    SELECT etf_id AS file_id, file_name, dt, content FROM ${parts/downloads} WHERE outcome = 'landed'
),
extended AS MATERIALIZED (
    SELECT * EXCLUDE (holding_id) FROM etf_holdings UNION ALL SELECT * FROM ${ingest_daily_holdings}
)
SELECT * FROM (WITH etf_holdings AS (FROM extended) SELECT * FROM ${top_movers})
