-- Parsed lines with their fate and stock id.
SELECT l.* EXCLUDE (stripped), s.id AS stock_id,
       CASE WHEN (length(stripped) = 8 AND contains(stripped, 'CASH')) OR stripped LIKE '___/___' THEN 'currency'
            WHEN s.id IS NULL THEN 'unmatched'
            WHEN shares || weight_pct || market_value || price IS NULL
                OR list_has_any([shares, weight_pct, market_value, price], ['NA', 'N/A', 'NaN', 'null'])
                THEN 'incomplete'
            ELSE 'kept' END AS fate
FROM (
    SELECT *, regexp_replace(name, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS stripped
    FROM ${parse_holdings_files}
) l
LEFT JOIN stocks s ON s.symbol = l.ticker
