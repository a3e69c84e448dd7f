SELECT etf_id, stock_id, min(dt) AS valid_from, last(next_dt ORDER BY dt) AS valid_to,
       num_shares, count(*) AS n_snapshots
FROM (
    SELECT *, snapshot_no - row_number() OVER (PARTITION BY etf_id, stock_id, num_shares ORDER BY dt) AS island
    FROM etf_holdings JOIN ${parts/fund_dates} USING (etf_id, dt)
)
GROUP BY etf_id, stock_id, num_shares, island
