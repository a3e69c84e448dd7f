SELECT *, 'stored' AS source FROM stocks
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM stocks) + row_number() OVER (ORDER BY priority, row_id),
       symbol, name, exchange, country, ipo_year, source
FROM ${parts/winning_listings}
