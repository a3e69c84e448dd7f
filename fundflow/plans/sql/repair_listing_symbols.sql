SELECT row_id, batch_id, coalesce(given, if(len(named) = 1, named[1], NULL)) AS symbol, name,
       CASE WHEN given IS NOT NULL THEN 'given' WHEN len(named) = 1 THEN 'repaired'
            WHEN len(named) > 1 THEN 'ambiguous' ELSE 'missing' END AS state
FROM (
    SELECT row_id, batch_id, regexp_replace(nullif(l.symbol, ''), '[-^]', '.', 'g') AS given,
           nullif(l.name, '') AS name,
           (SELECT list(s.symbol) FROM stocks s WHERE s.name = nullif(l.name, '')) AS named
    FROM exchange_listings l
)
