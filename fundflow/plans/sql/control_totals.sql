SELECT etf_id, symbol AS etf, name AS etf_name, count(*) AS n_rows, min(dt) AS first_dt, max(dt) AS last_dt,
       sum(num_shares)::DECIMAL(30, 2) AS num_shares, sum(weight)::DECIMAL(22, 6) AS weight,
       sum(market_value)::DECIMAL(30, 2) AS market_value,
       count(*) - count(h.num_shares + h.weight + h.market_value + h.average_price) AS n_incomplete
FROM etf_holdings h LEFT JOIN stocks ON id = etf_id
GROUP BY etf_id, symbol, name
