SELECT etf_id, stock_id, f.symbol AS etf, f.name AS etf_name, s.symbol AS stock, s.name AS stock_name,
       dt, shares_change, market_val_change
FROM ${parts/daily_changes}
LEFT JOIN stocks f ON f.id = etf_id
LEFT JOIN stocks s ON s.id = stock_id
WHERE dt = (SELECT max(dt) FROM etf_holdings)
