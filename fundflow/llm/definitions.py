"""DuckDB reference queries for the corpus query results that can be expressed in plain SQL."""

_WORDS = r"SELECT doc_id, concat(text) AS text, regexp_extract_all(concat(text), '[^\x20\x09-\x0D]+') AS words"

BASE_MEASUREMENTS_SQL = rf"""
WITH docs AS ({_WORDS} FROM documents),
windows AS (SELECT doc_id, place, words[place:place + 2] AS run FROM docs, unnest(range(1, len(words) - 1)) p(place)),
repeats AS (
    SELECT doc_id, count(DISTINCT place + shift) AS n_words
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1), range(3) s(shift) GROUP BY doc_id
),
lined AS (
    SELECT *, list_filter(string_split(text, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM docs
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeats.n_words, 0) AS n_repeat_words, len(words) < 50 OR 2 * n_repeat_words > len(words) AS base_failed
FROM lined LEFT JOIN repeats USING (doc_id)
"""
