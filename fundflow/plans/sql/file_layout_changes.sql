WITH headers AS (
    SELECT file_id, etf_id, dt, header, lag(file_id) OVER w AS previous_file_id, lag(header) OVER w AS previous
    FROM ${parts/file_records} WHERE line_no = 0 AND etf_id IS NOT NULL AND list_contains(header, 'Ticker')
    WINDOW w AS (PARTITION BY etf_id ORDER BY dt, file_id)
)
SELECT file_id, etf_id, dt, previous_file_id,
       coalesce(array_to_string(list_sort(list_distinct([x FOR x IN header IF x NOT IN previous])), '|'), '') AS added,
       coalesce(array_to_string(list_sort(list_distinct([x FOR x IN previous IF x NOT IN header])), '|'), '') AS removed
FROM headers WHERE header <> previous
