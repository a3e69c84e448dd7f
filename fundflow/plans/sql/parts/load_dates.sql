-- Each load date with the one before it.
SELECT dt, lag(dt) OVER (ORDER BY dt) AS previous_dt
FROM (SELECT DISTINCT dt FROM etf_holdings)
