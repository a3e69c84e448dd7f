WITH winners AS (
    SELECT * EXCLUDE (row_id) FROM ${parts/accepted_staged}
    QUALIFY row_id = max(row_id) OVER (PARTITION BY etf_id, stock_id, dt)
),
stored AS (SELECT * EXCLUDE (holding_id) FROM etf_holdings WHERE dt IN (SELECT dt FROM winners)),
changed AS (FROM winners EXCEPT FROM stored)
SELECT *, 'inserted' AS action FROM changed ANTI JOIN stored USING (etf_id, stock_id, dt)
UNION ALL
SELECT *, 'updated' FROM changed SEMI JOIN stored USING (etf_id, stock_id, dt)
UNION ALL
SELECT *, 'kept' FROM stored ANTI JOIN changed USING (etf_id, stock_id, dt)
