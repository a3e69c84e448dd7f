SELECT etf_id, dt, previous_dt, sum(coalesce(value1, 0) - coalesce(value0, 0))::DECIMAL(30, 2) AS value_change,
       coalesce(sum(value1) FILTER (NOT held0), 0)::DECIMAL(30, 2) AS opened_value,
       coalesce(sum(value0) FILTER (NOT held1), 0)::DECIMAL(30, 2) AS closed_value,
       coalesce(sum(shares0 * (price1 - price0)) FILTER (is_complete), 0) AS price_effect,
       coalesce(sum((shares1 - shares0) * price1) FILTER (is_complete), 0) AS trade_effect,
       value_change - opened_value + closed_value - price_effect - trade_effect AS residual
FROM (SELECT *, shares0 + shares1 + price0 + price1 IS NOT NULL AS is_complete FROM ${parts/fund_steps})
GROUP BY etf_id, dt, previous_dt
