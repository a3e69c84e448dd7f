SELECT e.etf_id, e.symbol, by_id.symbol AS master_symbol, by_symbol.id AS master_id,
       CASE WHEN by_id.id = by_symbol.id THEN 'ok' WHEN by_id.id <> by_symbol.id THEN 'conflict'
            WHEN by_id.id IS NOT NULL THEN 'id_only' WHEN by_symbol.id IS NOT NULL THEN 'symbol_only'
            ELSE 'unknown' END AS verdict,
       (SELECT count(*) FROM etf_holdings h WHERE h.etf_id IN (e.etf_id, by_symbol.id)) AS n_holdings
FROM (SELECT DISTINCT etf_id, nullif(symbol, '') AS symbol FROM ignored_funds) e
LEFT JOIN stocks by_id ON by_id.id = e.etf_id
LEFT JOIN stocks by_symbol ON by_symbol.symbol = e.symbol
