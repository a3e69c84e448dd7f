WITH weighted AS (SELECT * FROM ${parts/latest_rows} WHERE weight > 0)
SELECT a.etf_id AS etf_id_a, b.etf_id AS etf_id_b, count(*) AS n_common,
       sum(least(a.weight, b.weight))::DECIMAL(22, 6) AS overlap
FROM weighted a JOIN weighted b ON a.stock_id = b.stock_id AND a.etf_id < b.etf_id
GROUP BY ALL HAVING overlap >= 0.6
