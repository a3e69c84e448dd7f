-- The median of the positive prices that holders report.
SELECT stock_id, dt, CAST((prices[(n_funds + 1) // 2] + prices[n_funds // 2 + 1]) * 0.5 AS DECIMAL(21, 3)) AS price,
       prices[1] AS low, prices[-1] AS high, n_funds
FROM (
    SELECT stock_id, dt, list(average_price ORDER BY average_price) AS prices, count(*) AS n_funds
    FROM etf_holdings WHERE average_price > 0 GROUP BY ALL
)
