SELECT date_trunc('hour', fetched) AS hour_start, count(*) AS n_files,
       coalesce(sum(strlen(content)), 0)::BIGINT AS n_bytes,
       count(*) FILTER (coalesce(content, '') = '') AS n_empty, count(*) FILTER (fetched::DATE > dt) AS n_late
FROM (SELECT DISTINCT *, make_timestamp(epoch_us(fetched_at)) AS fetched FROM holdings_files)
GROUP BY ALL
