SELECT etf_id, (row_number() OVER w)::INT AS place, f.symbol AS etf, stock_id, s.symbol AS stock, s.name AS stock_name,
       dt, weight, (sum(weight) OVER w)::DECIMAL(22, 6) AS cumulative_weight, market_value
FROM ${parts/current_rows}
LEFT JOIN stocks f ON f.id = etf_id
LEFT JOIN stocks s ON s.id = stock_id
WHERE weight IS NOT NULL
WINDOW w AS (PARTITION BY etf_id ORDER BY weight DESC, market_value DESC NULLS LAST, stock_id)
QUALIFY place <= 10
