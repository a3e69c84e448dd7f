WITH days AS ${parts/weekdays},
missed AS (
    SELECT *, day_no - row_number() OVER (PARTITION BY etf_id ORDER BY day) AS island
    FROM (SELECT etf_id, days.* FROM days, (FROM etf_urls ANTI JOIN ignored_funds USING (etf_id))) e
    ANTI JOIN etf_holdings h ON h.etf_id = e.etf_id AND h.dt = e.day
)
SELECT etf_id, min(day) AS from_dt, max(day) AS to_dt, count(*) AS n_days,
       max(day) = (SELECT max(day) FROM days) AS is_ongoing
FROM missed GROUP BY etf_id, island
