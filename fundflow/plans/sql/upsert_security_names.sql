WITH listed AS (
    SELECT * REPLACE (arg_max(name, row_id) OVER (PARTITION BY symbol) AS name)
    FROM ${parts/accepted_listings} WHERE source = 'exchange'
    QUALIFY row_id = min(row_id) OVER (PARTITION BY symbol)
)
SELECT s.id, symbol, coalesce(l.name, s.name) AS name, s.exchange, s.country, s.ipo_year,
       if(l.name <> s.name, 'updated', 'kept') AS action
FROM stocks s LEFT JOIN listed l USING (symbol)
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM stocks) + row_number() OVER (ORDER BY row_id),
       symbol, name, exchange, country, ipo_year, 'inserted'
FROM listed ANTI JOIN stocks USING (symbol)
