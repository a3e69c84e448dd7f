WITH baskets AS (SELECT DISTINCT etf_id, stock_id FROM ${parts/latest_rows}),
limits AS (SELECT count(DISTINCT etf_id) AS n, greatest(4, (n + 99) // 100) AS needed FROM baskets),
singles AS (SELECT stock_id, list(etf_id) AS funds FROM baskets GROUP BY stock_id HAVING count(*) >= 4),
pairs AS (
    SELECT a.stock_id AS a, b.stock_id AS b, list_intersect(a.funds, b.funds) AS holders,
           len(a.funds) / n AS share_a, len(b.funds) / n AS share_b
    FROM singles a, singles b, limits WHERE a.stock_id < b.stock_id AND len(holders) >= needed
),
sets AS (
    SELECT [a, b] AS ids, len(holders) AS n_funds, share_a * share_b AS chance FROM pairs
    UNION ALL
    SELECT [p.a, p.b, q.b], len(list_intersect(p.holders, q.holders)), p.share_a * p.share_b * q.share_b
    FROM pairs p JOIN pairs q ON p.a = q.a AND p.b < q.b
)
SELECT array_to_string(ids, ',') AS stock_ids, len(ids)::INT AS set_size, n_funds, n_funds / n / chance AS lift
FROM sets, limits WHERE n_funds >= needed
