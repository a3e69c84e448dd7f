WITH RECURSIVE used AS (SELECT * FROM ${parts/latest_rows} WHERE market_value > 0 AND etf_id <> stock_id),
edges AS (
    SELECT src, dst, market_value::DOUBLE / (sum(market_value) OVER (PARTITION BY src))::DOUBLE AS share
    FROM (
        SELECT etf_id AS src, stock_id AS dst, market_value FROM used
        UNION ALL
        SELECT stock_id, etf_id, market_value FROM used
    )
),
nodes AS (SELECT src AS id, count(*) OVER () AS n FROM edges GROUP BY src),
scores AS (
    SELECT id, n, 1 / n AS score, 0 AS iteration FROM nodes
    UNION ALL
    SELECT dst, n, 0.15::DOUBLE / n + 0.85 * sum(score * share), iteration + 1
    FROM scores JOIN edges ON src = id WHERE iteration < 20 GROUP BY dst, n, iteration
)
SELECT id, id IN (SELECT etf_id FROM used) AS is_fund, score FROM scores WHERE iteration = 20
