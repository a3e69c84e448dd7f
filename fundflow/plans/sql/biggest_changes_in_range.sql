WITH spans AS (
    SELECT etf_id, min(dt) AS from_dt, max(dt) AS to_dt FROM etf_holdings
    WHERE dt BETWEEN DATE '2025-01-01' AND DATE '2025-01-31' GROUP BY etf_id HAVING count(DISTINCT dt) > 1
),
spanned AS (SELECT * FROM etf_holdings JOIN spans USING (etf_id)),
changes AS (
    SELECT etf_id, stock_id, from_dt, to_dt,
           if(l.dt IS NULL, 0, l.num_shares) - if(e.dt IS NULL, 0, e.num_shares) AS shares_change,
           if(l.dt IS NULL, 0, l.market_value) - if(e.dt IS NULL, 0, e.market_value) AS market_val_change
    FROM (FROM spanned WHERE dt = to_dt) l
    FULL JOIN (FROM spanned WHERE dt = from_dt) e USING (etf_id, stock_id, from_dt, to_dt)
)
SELECT etf_id, (row_number() OVER (PARTITION BY etf_id ORDER BY abs(shares_change) DESC, stock_id))::INT AS place,
       * EXCLUDE (etf_id)
FROM changes WHERE shares_change <> 0
QUALIFY place <= 5
