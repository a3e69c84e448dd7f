WITH steps AS (
    SELECT stock_id, lag(dt) OVER w AS from_dt, dt AS to_dt, num_shares::DOUBLE / lag(num_shares) OVER w AS rise,
           lag(average_price) OVER w / average_price::DOUBLE AS fall
    FROM etf_holdings WHERE num_shares <> 0 AND average_price > 0
    WINDOW w AS (PARTITION BY etf_id, stock_id ORDER BY dt)
),
reports AS (
    SELECT stock_id, from_dt, to_dt, factor FROM steps, unnest([2, 3, 4, 5, 10, 1/2, 1/3, 1/4, 1/5, 1/10]) f(factor)
    WHERE rise > 0 AND abs(ln(abs(rise) / factor)) < 0.2 AND abs(ln(fall / factor)) < 0.2
),
moves AS (
    SELECT *, lag(dt) OVER w AS previous_dt, lag(level) OVER w / level::DOUBLE AS fall
    FROM (
        SELECT stock_id, dt, list(average_price ORDER BY average_price)[(count(*) + 1) // 2] AS level
        FROM etf_holdings WHERE average_price > 0 GROUP BY ALL
    )
    WINDOW w AS (PARTITION BY stock_id ORDER BY dt)
),
splits AS (
    SELECT stock_id, dt, arg_min(factor, abs(ln(fall / factor))) AS factor FROM moves JOIN reports USING (stock_id)
    WHERE from_dt < dt + 7 AND to_dt > previous_dt - 7 AND abs(ln(fall / factor)) < 0.2 GROUP BY ALL
)
SELECT p.stock_id, p.dt, price, coalesce(product(factor), 1) AS split_factor,
       if(price > 1.25 * level, level, price)::DOUBLE / split_factor AS adjusted_price
FROM ${parts/daily_prices} p JOIN moves USING (stock_id, dt)
LEFT JOIN splits s ON s.stock_id = p.stock_id AND s.dt > p.dt
GROUP BY p.stock_id, p.dt, price, level
