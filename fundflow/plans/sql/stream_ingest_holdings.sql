SELECT * EXCLUDE (is_accepted)
FROM ${parts/file_positions} ANTI JOIN etf_holdings USING (etf_id, stock_id, dt)
WHERE is_accepted
QUALIFY file_id = min(file_id) OVER (PARTITION BY etf_id, stock_id, dt)
