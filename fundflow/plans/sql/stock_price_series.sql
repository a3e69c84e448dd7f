SELECT *, lag(dt) OVER w AS previous_dt, price - lag(price) OVER w AS price_change
FROM ${parts/daily_prices}
WINDOW w AS (PARTITION BY stock_id ORDER BY dt)
