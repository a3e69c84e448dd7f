WITH RECURSIVE steps AS (SELECT etf_id, stock_id, weight::DOUBLE AS weight FROM ${parts/current_rows} WHERE weight > 0),
walks AS (
    SELECT etf_id, stock_id, weight, 1 AS depth FROM steps
    WHERE etf_id IN (SELECT etf_id FROM steps WHERE stock_id IN (SELECT etf_id FROM steps))
    UNION ALL
    SELECT w.etf_id, s.stock_id, sum(w.weight * s.weight), depth + 1
    FROM walks w JOIN steps s ON s.etf_id = w.stock_id WHERE depth < 10 GROUP BY w.etf_id, s.stock_id, depth
)
SELECT etf_id, stock_id, sum(weight) AS exposure, min(depth) AS min_depth
FROM walks WHERE stock_id NOT IN (SELECT etf_id FROM steps) GROUP BY etf_id, stock_id
