-- Every Monday to Friday from the history's first date to its last, numbered.
SELECT day, row_number() OVER (ORDER BY day) AS day_no
FROM (SELECT unnest(generate_series(min(dt), max(dt), INTERVAL 1 DAY))::DATE AS day FROM etf_holdings)
WHERE isodow(day) <= 5
