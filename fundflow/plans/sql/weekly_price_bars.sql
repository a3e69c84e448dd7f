SELECT stock_id, date_trunc('week', dt)::DATE AS week_start, first(price ORDER BY dt) AS open_price,
       max(price) AS high_price, min(price) AS low_price, last(price ORDER BY dt) AS close_price, count(*) AS n_days
FROM ${parts/daily_prices} GROUP BY ALL
