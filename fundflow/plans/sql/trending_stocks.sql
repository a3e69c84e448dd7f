-- A text is cut at its dollar signs, so that each part can be checked against the end of the one before.
WITH dated AS (
    SELECT DISTINCT post_id, author_id, DATE '1970-01-01' + floor(epoch(posted_at) / 86400)::INT AS dt,
           string_split(' ' || text, '$') AS parts
    FROM posts
),
tags AS (
    SELECT post_id, author_id, dt, regexp_extract(parts[n], '^[A-Za-z0-9]+([./][A-Za-z0-9]+)*\.?') AS tag
    FROM dated, unnest(range(2, len(parts) + 1)) p(n) WHERE regexp_matches(parts[n - 1], '[^A-Za-z0-9]$')
),
daily AS (
    SELECT id AS stock_id, dt, symbol, count(DISTINCT post_id) AS n_posts, count(DISTINCT author_id) AS n_authors
    FROM (SELECT *, if(tag IN (SELECT symbol FROM stocks), tag, rtrim(tag, '.')) AS symbol FROM tags)
    JOIN stocks USING (symbol) GROUP BY ALL
),
compared AS (
    SELECT *, least(dt - (SELECT min(dt) FROM dated), 7) AS n_days,
           (SELECT coalesce(sum(e.n_posts), 0) FROM daily e
            WHERE e.stock_id = d.stock_id AND e.dt BETWEEN d.dt - 7 AND d.dt - 1) AS n_before,
           (SELECT max(l.dt) FROM ${parts/load_dates} l WHERE l.dt <= d.dt) AS holdings_dt
    FROM daily d WHERE n_authors >= 5
)
SELECT c.stock_id, c.dt, symbol, n_posts, n_authors, n_before / n_days AS usual_posts, holdings_dt,
       count(DISTINCT etf_id) AS n_funds, coalesce(sum(market_value), 0)::DECIMAL(30, 2) AS market_value
FROM compared c LEFT JOIN etf_holdings h ON h.stock_id = c.stock_id AND h.dt = holdings_dt
WHERE n_days > 0 AND n_posts * n_days >= 3 * n_before GROUP BY ALL
