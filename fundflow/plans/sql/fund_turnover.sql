WITH trades AS (
    SELECT etf_id, date_trunc('month', dt)::DATE AS month_start,
           sum(shares_change * if(held1, price1, price0)) FILTER (shares_change > 0) AS purchases,
           -sum(shares_change * if(held1, price1, price0)) FILTER (shares_change < 0) AS sales
    FROM ${parts/fund_steps} WHERE if(held1, price1, price0) > 0 GROUP BY ALL
),
months AS (
    SELECT etf_id, date_trunc('month', dt)::DATE AS month_start,
           coalesce(sum(market_value), 0)::DOUBLE / count(DISTINCT dt) AS average_value
    FROM etf_holdings GROUP BY ALL
)
SELECT etf_id, month_start, coalesce(purchases, 0) AS bought, coalesce(sales, 0) AS sold, average_value,
       if(average_value > 0, least(bought, sold)::DOUBLE / average_value, NULL) AS turnover
FROM months LEFT JOIN trades USING (etf_id, month_start)
