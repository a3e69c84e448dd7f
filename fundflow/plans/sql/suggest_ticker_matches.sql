-- Compares every pair of names that share a gram.
WITH names AS (
    SELECT ticker, usual_name, NULL AS stock_id, usual_name AS name FROM ${unmatched_tickers}
    UNION ALL
    SELECT NULL, NULL, id, name FROM stocks
),
sets AS (
    SELECT *, upper(regexp_replace(name, '[^A-Za-z0-9]', '', 'g')) AS reduced,
           list_distinct([substr(reduced, i, 3) FOR i IN range(1, length(reduced) - 1)]) AS grams
    FROM names
),
grams AS MATERIALIZED (SELECT ticker, usual_name, stock_id, len(grams) AS size, unnest(grams) AS gram FROM sets)
SELECT t.ticker, t.usual_name, s.stock_id, count(*) / (t.size + s.size - count(*)) AS similarity
FROM grams t JOIN grams s USING (gram)
WHERE t.ticker IS NOT NULL AND s.stock_id IS NOT NULL
GROUP BY t.ticker, t.usual_name, s.stock_id, t.size, s.size
HAVING 10 * count(*) >= 7 * (t.size + s.size - count(*))
QUALIFY row_number() OVER (PARTITION BY t.ticker ORDER BY similarity DESC, s.stock_id) = 1
