WITH RECURSIVE holds AS (
    SELECT etf_id, stock_id AS inner_etf_id FROM ${parts/current_rows}
    WHERE stock_id IN (SELECT etf_id FROM etf_holdings)
),
chains AS (
    SELECT *, 1 AS length FROM holds
    UNION
    SELECT c.etf_id, h.inner_etf_id, length + 1 FROM chains c JOIN holds h ON h.etf_id = c.inner_etf_id
    WHERE length < (SELECT count(DISTINCT etf_id) FROM holds)
),
shortest AS (SELECT etf_id, inner_etf_id, min(length) AS depth FROM chains GROUP BY ALL)
SELECT *, EXISTS (FROM shortest back WHERE back.etf_id = s.inner_etf_id AND back.inner_etf_id = s.etf_id) AS in_cycle
FROM shortest s
