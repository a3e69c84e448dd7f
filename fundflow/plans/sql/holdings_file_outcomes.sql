WITH files AS (
    SELECT DISTINCT file_id, TRY_CAST(regexp_extract(file_name, '^([0-9]{1,18})(\.|$)', 1) AS BIGINT) AS etf_id, dt
    FROM holdings_files
),
judged AS (
    SELECT *, CASE WHEN etf_id IS NULL THEN 'bad_name'
                   WHEN etf_id IN (SELECT etf_id FROM ignored_funds) THEN 'ignored'
                   WHEN etf_id NOT IN (SELECT id FROM stocks) THEN 'unknown_fund'
                   WHEN file_id NOT IN (SELECT file_id FROM ${parts/readable_records}) THEN 'unreadable'
                   WHEN file_id IN (SELECT file_id FROM ${parts/file_positions} WHERE NOT is_accepted) THEN 'bad_number'
                   ELSE 'accepted' END AS outcome
    FROM files
),
events AS (
    SELECT file_id, fate FROM ${parts/judged_lines}
    UNION ALL
    SELECT file_id, 'added' FROM ${stream_ingest_holdings}
),
counts AS (
    SELECT file_id, count(*) FILTER (fate <> 'added') AS n_lines,
           count(*) FILTER (fate = 'currency') AS n_currency, count(*) FILTER (fate = 'unmatched') AS n_unmatched,
           count(*) FILTER (fate = 'incomplete') AS n_incomplete, count(*) FILTER (fate = 'kept') AS n_kept,
           count(*) FILTER (fate = 'added') AS n_added
    FROM judged LEFT JOIN events USING (file_id) WHERE outcome = 'accepted' GROUP BY file_id
)
SELECT * FROM judged LEFT JOIN counts USING (file_id)
