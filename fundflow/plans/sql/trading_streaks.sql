WITH trades AS (
    SELECT s.*, snapshot_no, if(shares1 > shares0, 'buy', 'sell') AS direction
    FROM ${parts/fund_steps} s JOIN ${parts/fund_dates} USING (etf_id, dt)
    WHERE shares1 <> shares0
)
SELECT etf_id, stock_id, min(previous_dt) AS from_dt, max(dt) AS to_dt, direction, count(*) AS n_steps,
       arg_max(shares1, dt) - arg_min(shares0, dt) AS shares_change
FROM (
    SELECT *, snapshot_no - row_number() OVER (PARTITION BY etf_id, stock_id, direction ORDER BY dt) AS island
    FROM trades
)
GROUP BY etf_id, stock_id, direction, island HAVING count(*) >= 3
