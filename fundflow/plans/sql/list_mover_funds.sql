SELECT etf, row_number() OVER (ORDER BY etf) AS sort_order
FROM (SELECT DISTINCT etf FROM ${top_movers} WHERE etf IS NOT NULL)
