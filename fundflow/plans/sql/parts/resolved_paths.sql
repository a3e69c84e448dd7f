-- Visited paths with the ticker and fund that their link names.
SELECT v.*, coalesce(exact.id, dotted.id) AS etf_id, if(exact.id IS NULL, 'dotted', 'exact') AS origin
FROM (
    SELECT *, string_split(string_split(csv_url, 'fileName=')[-1], '_holdings')[1] AS ticker
    FROM ${parts/visited_paths}
) v
LEFT JOIN stocks exact ON exact.symbol = nullif(ticker, '')
LEFT JOIN stocks dotted ON dotted.symbol = left(nullif(ticker, ''), -1) || '.' || right(ticker, 1)
