WITH lines AS (
    SELECT *, count(name) OVER (PARTITION BY ticker, name) AS n_named
    FROM ${parts/judged_lines} ANTI JOIN ignored_funds USING (etf_id)
    WHERE fate = 'unmatched' AND etf_id IS NOT NULL
)
SELECT ticker, count(*) AS n_lines, count(DISTINCT etf_id) AS n_funds, min(dt) AS first_dt, max(dt) AS last_dt,
       first(name ORDER BY n_named DESC, name) AS usual_name
FROM lines GROUP BY ticker
