SELECT (SELECT coalesce(max(holding_id), 0) FROM etf_holdings) + row_number() OVER (ORDER BY row_id) AS holding_id,
       * EXCLUDE (row_id)
FROM (
    SELECT * FROM ${parts/accepted_staged} ANTI JOIN etf_holdings USING (etf_id, stock_id, dt)
    QUALIFY row_id = min(row_id) OVER (PARTITION BY etf_id, stock_id, dt)
)
