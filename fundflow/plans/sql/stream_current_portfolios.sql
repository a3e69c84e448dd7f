-- NaN is recognized by its text. Parquet statistics leave NaN out, which can mislead DuckDB's isnan.
SELECT DISTINCT etf_id, stock_id, dt, row_id,
       if(num_shares::VARCHAR LIKE '%nan', NULL, num_shares) AS num_shares,
       if(weight::VARCHAR LIKE '%nan', NULL, weight) AS weight,
       if(market_value::VARCHAR LIKE '%nan', NULL, market_value) AS market_value,
       if(average_price::VARCHAR LIKE '%nan', NULL, average_price) AS average_price
FROM staged_holdings WHERE etf_id IS NOT NULL AND stock_id IS NOT NULL AND dt IS NOT NULL
QUALIFY dt = max(dt) OVER (PARTITION BY etf_id) AND row_id = max(row_id) OVER (PARTITION BY etf_id, stock_id, dt)
