-- The holdings on the table's greatest date.
SELECT * FROM etf_holdings WHERE dt = (SELECT max(dt) FROM etf_holdings)
