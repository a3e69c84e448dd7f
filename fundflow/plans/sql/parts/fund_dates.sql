-- Each fund's snapshot dates, numbered, with their neighbours.
SELECT etf_id, dt, lag(dt) OVER w AS previous_dt, lead(dt) OVER w AS next_dt, row_number() OVER w AS snapshot_no
FROM (SELECT DISTINCT etf_id, dt FROM etf_holdings)
WINDOW w AS (PARTITION BY etf_id ORDER BY dt)
