SELECT etf_id, stock_id, dt, count(DISTINCT row_id) AS n_rows, count(DISTINCT batch_id) AS n_batches,
       count(DISTINCT [if(isnan(x), NULL, x + 0) FOR x IN [s.num_shares, s.weight, s.market_value, s.average_price]])
           AS n_versions,
       min(row_id) AS first_row_id, max(row_id) AS last_row_id, count(holding_id) > 0 AS is_stored
FROM staged_holdings s LEFT JOIN etf_holdings USING (etf_id, stock_id, dt)
WHERE etf_id IS NOT NULL AND stock_id IS NOT NULL AND dt IS NOT NULL
GROUP BY etf_id, stock_id, dt HAVING n_rows > 1 OR is_stored
