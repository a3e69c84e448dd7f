-- The header (line 0) and later records of each file without an open quote, found field by field.
WITH files AS (
    SELECT DISTINCT file_id, dt, regexp_replace(content, '^\x{FEFF}', '') || chr(10) AS text,
           TRY_CAST(regexp_extract(file_name, '^([0-9]{1,18})(\.|$)', 1) AS BIGINT) AS etf_id
    FROM holdings_files
),
tokenized AS (
    SELECT *, regexp_extract_all(text, '(?:"(?:[^"]|"")*")?(?:[^",\n][^,\n]*)?[,\n]') AS tokens FROM files
),
tokens AS (
    SELECT file_id, etf_id, dt, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS token_no
    FROM tokenized WHERE array_to_string(tokens, '') = text
),
fields AS (
    SELECT *, regexp_replace(token, '(,|\r?\n)$', '') AS raw,
           count(*) FILTER (ends_with(token, chr(10))) OVER (
               PARTITION BY file_id ORDER BY token_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS record_no
    FROM tokens
),
records AS (
    SELECT file_id, etf_id, dt, row_number() OVER (PARTITION BY file_id ORDER BY record_no) AS place,
           list(if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw) ORDER BY token_no) AS fields
    FROM fields GROUP BY file_id, etf_id, dt, record_no HAVING count(*) > 1 OR max(raw) <> ''
),
numbered AS (
    SELECT *, place - coalesce(max(place) FILTER (fields[1] = 'Ticker') OVER (PARTITION BY file_id), 1) AS line_no
    FROM records
)
SELECT r.file_id, r.etf_id, r.dt, r.line_no::INT AS line_no, r.fields, h.fields AS header
FROM numbered r JOIN numbered h ON h.file_id = r.file_id AND h.line_no = 0
WHERE r.line_no >= 0
