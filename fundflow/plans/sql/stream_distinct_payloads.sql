SELECT DISTINCT file_id, file_name, dt, make_timestamp(epoch_us(fetched_at)) AS fetched_at,
       strlen(content) AS n_bytes, sha256(content) AS sha256
FROM holdings_files WHERE content <> ''
QUALIFY file_id = min(file_id) OVER (PARTITION BY file_name, content)
