WITH prices AS ${parts/daily_prices},
returns AS (
    SELECT l.stock_id, (l.price * 1000)::DOUBLE / (e.price * 1000)::DOUBLE - 1 AS own,
           avg(own) OVER (PARTITION BY l.dt) AS market
    FROM prices l JOIN ${parts/load_dates} d USING (dt)
    JOIN prices e ON e.stock_id = l.stock_id AND e.dt = d.previous_dt
    WHERE l.price <= 1.5 * e.price AND e.price <= 1.5 * l.price
)
SELECT stock_id, count(*) AS n_returns, covar_pop(own, market) / var_pop(market) AS beta,
       avg(own) - beta * avg(market) AS alpha,
       if(count(DISTINCT own) > 1, corr(own, market) ** 2, NULL) AS r_squared
FROM returns GROUP BY stock_id HAVING count(*) >= 10 AND count(DISTINCT market) > 1
