WITH contents AS (
    SELECT etf_id, dt, count(*) AS n_positions,
           list((stock_id, num_shares, weight, market_value, average_price) ORDER BY stock_id)::VARCHAR AS content
    FROM etf_holdings GROUP BY etf_id, dt
),
dated AS (
    SELECT *, max(dt) FILTER (is_fresh) OVER (PARTITION BY etf_id ORDER BY dt) AS fresh_dt
    FROM (
        SELECT *, content IS DISTINCT FROM lag(content) OVER (PARTITION BY etf_id ORDER BY dt) AS is_fresh
        FROM contents
    )
)
SELECT etf_id, dt, fresh_dt, row_number() OVER (PARTITION BY etf_id, fresh_dt ORDER BY dt) AS n_repeats, n_positions
FROM dated WHERE NOT is_fresh
