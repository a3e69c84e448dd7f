-- Every holding with its changes since the table's previous load date.
SELECT h.etf_id, h.stock_id, h.dt, d.previous_dt, p.num_shares AS previous_shares,
       h.num_shares - p.num_shares AS shares_change,
       h.market_value - p.market_value AS market_val_change
FROM etf_holdings h
JOIN ${parts/load_dates} d USING (dt)
LEFT JOIN etf_holdings p ON p.etf_id = h.etf_id AND p.stock_id = h.stock_id AND p.dt = d.previous_dt
