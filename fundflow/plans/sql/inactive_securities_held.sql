WITH states AS (
    SELECT * FROM ${parts/decoded_assets} WHERE symbol IS NOT NULL AND status IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY symbol)
)
SELECT etf_id, stock_id, dt, symbol, row_id AS feed_row_id, weight, market_value
FROM ${parts/latest_rows} JOIN stocks ON id = stock_id JOIN states USING (symbol)
WHERE status = 'inactive'
