SELECT *, count(*) AS n_rows FROM (
    SELECT 'etf_holdings' AS table_name, 'etf_id' AS column_name, etf_id AS missing_id FROM etf_holdings
    UNION ALL SELECT 'etf_holdings', 'stock_id', stock_id FROM etf_holdings
    UNION ALL SELECT 'staged_holdings', 'etf_id', etf_id FROM staged_holdings
    UNION ALL SELECT 'staged_holdings', 'stock_id', stock_id FROM staged_holdings
    UNION ALL SELECT 'etf_urls', 'etf_id', etf_id FROM etf_urls
    UNION ALL SELECT 'ignored_funds', 'etf_id', etf_id FROM ignored_funds
)
WHERE missing_id IS NOT NULL AND missing_id NOT IN (SELECT id FROM stocks) GROUP BY ALL
