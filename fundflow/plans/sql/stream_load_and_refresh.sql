WITH extended AS MATERIALIZED (
    SELECT * EXCLUDE (holding_id) FROM etf_holdings UNION ALL SELECT * FROM ${ingest_daily_holdings}
)
SELECT etf_id, stock_id, f.symbol AS etf, f.name AS etf_name, s.symbol AS stock, s.name AS stock_name, dt,
       shares_change, market_val_change, dt = (SELECT max(dt) FROM extended) AS is_current
FROM (WITH etf_holdings AS (FROM extended) SELECT * FROM ${top_movers_history})
LEFT JOIN stocks f ON f.id = etf_id LEFT JOIN stocks s ON s.id = stock_id
WHERE coalesce(dt >= (SELECT max(dt) FROM etf_holdings), true)
