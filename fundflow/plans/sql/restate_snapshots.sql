WITH restated AS (
    SELECT * EXCLUDE (file_id, is_accepted) FROM ${parts/file_positions} WHERE is_accepted
    QUALIFY file_id = max(file_id) OVER (PARTITION BY etf_id, dt)
),
stored AS (SELECT * EXCLUDE (holding_id) FROM etf_holdings SEMI JOIN restated USING (etf_id, dt)),
differences AS (
    SELECT *, 'inserted' AS action FROM restated ANTI JOIN stored USING (etf_id, stock_id, dt)
    UNION ALL
    SELECT *, 'deleted' FROM stored ANTI JOIN restated USING (etf_id, stock_id, dt)
    UNION ALL
    SELECT *, 'updated' FROM (FROM restated EXCEPT FROM stored) SEMI JOIN stored USING (etf_id, stock_id, dt)
)
SELECT etf_id, stock_id, dt, action, num_shares, weight, market_value, average_price FROM differences
