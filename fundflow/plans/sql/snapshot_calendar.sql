WITH dates AS (
    SELECT dt, count(*) AS n_rows, list(DISTINCT etf_id) AS funds,
           lag(dt) OVER (ORDER BY dt) AS previous_dt, lag(funds) OVER (ORDER BY dt) AS previous_funds
    FROM etf_holdings GROUP BY dt
)
SELECT dt, previous_dt, (dt - previous_dt)::INT AS gap_days, n_rows, len(funds) AS n_funds,
       len(previous_funds) - len(list_intersect(funds, previous_funds)) AS n_funds_gone,
       if(previous_dt IS NULL, NULL, len(funds) - len(list_intersect(funds, previous_funds))) AS n_funds_arrived,
       dt = max(dt) OVER () AS is_latest
FROM dates
