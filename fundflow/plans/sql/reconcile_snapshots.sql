SELECT etf_id, dt, count(*) AS n_positions,
       count(*) - count(num_shares + weight + market_value + average_price) AS n_incomplete,
       count(*) FILTER (num_shares < 0) AS n_short,
       count(*) FILTER (100 * abs(market_value - num_shares * average_price) > abs(market_value)) AS n_mismatched,
       sum(coalesce(weight, 0))::DECIMAL(22, 6) AS weight_sum,
       weight_sum BETWEEN 0.95 AND 1.05 AND n_incomplete + n_mismatched = 0 AS is_clean
FROM etf_holdings GROUP BY etf_id, dt
