-- The rows of all three sources whose batch has no gap.
SELECT * FROM (
    SELECT 'broker' AS source, 1 AS priority, row_id, batch_id, symbol, name, exchange,
           NULL::VARCHAR AS country, NULL::INT AS ipo_year
    FROM ${parts/decoded_assets} WHERE status = 'active'
    UNION ALL
    SELECT 'exchange', 2, row_id, batch_id, regexp_replace(nullif(symbol, ''), '[-^]', '.', 'g'),
           nullif(name, ''), nullif(exchange, ''), nullif(country, ''), ipo_year
    FROM exchange_listings
    UNION ALL
    SELECT 'fund', 3, row_id, batch_id, nullif(ticker, ''), nullif(name, ''), NULL, NULL, year(inception_date)::INT
    FROM fund_listings
)
QUALIFY NOT bool_or(symbol IS NULL OR name IS NULL OR (exchange IS NULL AND source <> 'fund'))
    OVER (PARTITION BY source, batch_id)
