SELECT etf_id, stock_id, dt, lag(dt) OVER w AS previous_dt, lag(num_shares) OVER w AS previous_shares, num_shares,
       num_shares - previous_shares AS shares_change
FROM etf_holdings WHERE num_shares IS NOT NULL
WINDOW w AS (PARTITION BY etf_id, stock_id ORDER BY dt)
QUALIFY shares_change <> 0 AND 5 * abs(shares_change) >= abs(previous_shares)
