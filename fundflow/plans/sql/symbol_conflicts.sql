WITH alphabet AS (SELECT 'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS letters)
SELECT l.source, l.row_id, l.symbol, l.name, m.source AS winner_source, m.name AS winner_name,
       translate(trim(l.name, ' '), letters, lower(letters))
           = translate(trim(m.name, ' '), letters, lower(letters)) AS same_name
FROM alphabet, ${parts/accepted_listings} l
ANTI JOIN ${parts/winning_listings} w USING (source, row_id)
JOIN ${build_security_master} m ON m.symbol = l.symbol
