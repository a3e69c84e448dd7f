SELECT stock_id, dt, list_avg(prices[2:]) AS moving_average,
       list_stddev_samp([ln(prices[i + 1] / prices[i]) FOR i IN range(1, 11)]) AS volatility
FROM (
    SELECT stock_id, dt, list(price::DOUBLE) OVER (PARTITION BY stock_id ORDER BY dt ROWS 10 PRECEDING) AS prices
    FROM ${parts/daily_prices}
)
WHERE len(prices) = 11
