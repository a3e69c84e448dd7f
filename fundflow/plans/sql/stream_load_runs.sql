WITH files AS (
    SELECT *, fetched > lag(fetched) OVER (PARTITION BY dt ORDER BY fetched) + INTERVAL 10 MINUTE AS starts_run
    FROM (SELECT DISTINCT *, make_timestamp(epoch_us(fetched_at)) AS fetched FROM holdings_files)
)
SELECT dt, min(fetched) AS started_at, max(fetched) AS ended_at, count(*) AS n_files,
       count(*) FILTER (coalesce(content, '') = '') AS n_empty
FROM (SELECT *, count(*) FILTER (starts_run) OVER (PARTITION BY dt ORDER BY fetched) AS run FROM files)
GROUP BY dt, run
