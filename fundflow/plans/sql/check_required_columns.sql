WITH checked AS (
    SELECT DISTINCT 'staged_holdings' AS table_name, row_id, batch_id,
           [if(etf_id IS NULL, 'etf_id', NULL), if(stock_id IS NULL, 'stock_id', NULL),
            if(dt IS NULL, 'dt', NULL)] AS gaps
    FROM staged_holdings
    UNION ALL
    SELECT 'exchange_listings', row_id, batch_id,
           [if(symbol <> '', NULL, 'symbol'), if(name <> '', NULL, 'name'), if(exchange <> '', NULL, 'exchange')]
    FROM exchange_listings
    UNION ALL
    SELECT 'fund_listings', row_id, batch_id, [if(ticker <> '', NULL, 'ticker'), if(name <> '', NULL, 'name')]
    FROM fund_listings
    UNION ALL
    SELECT 'broker_assets', row_id, batch_id, if(status = 'active',
           [if(symbol IS NULL, 'symbol', NULL), if(name IS NULL, 'name', NULL),
            if(exchange IS NULL, 'exchange', NULL)], [])
    FROM broker_assets LEFT JOIN ${parts/decoded_assets} USING (row_id, batch_id)
),
sized AS (SELECT *, count(*) OVER (PARTITION BY table_name, batch_id) AS batch_rows FROM checked)
SELECT * FROM (SELECT table_name, row_id, unnest(gaps) AS column_name, batch_id, batch_rows FROM sized)
WHERE column_name IS NOT NULL
