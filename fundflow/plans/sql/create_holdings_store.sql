SELECT 'stocks' AS table_name, 'all' AS slice, count(*) AS row_count, NULL::DECIMAL(30, 2) AS market_value
FROM stocks
UNION ALL
SELECT 'etf_urls', 'all', count(*), NULL FROM etf_urls WHERE etf_id IN (SELECT id FROM stocks)
UNION ALL
SELECT 'etf_holdings', dt::VARCHAR, count(*), sum(market_value)::DECIMAL(30, 2)
FROM etf_holdings
WHERE etf_id IN (SELECT id FROM stocks) AND stock_id IN (SELECT id FROM stocks)
GROUP BY dt
