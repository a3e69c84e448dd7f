SELECT as_of, etf_id, stock_id, dt, (as_of - dt)::INT AS age_days, num_shares, weight, market_value, average_price
FROM etf_holdings, (VALUES (DATE '2024-12-31'), (DATE '2025-01-22'), (DATE '2025-02-09')) days(as_of)
WHERE dt <= as_of
QUALIFY dt = max(dt) OVER (PARTITION BY as_of, etf_id)
