WITH closings AS (
    SELECT frequency, date_trunc(frequency, dt)::DATE AS period_start, etf_id, max(dt) AS closing_dt,
           lag(max(dt)) OVER (PARTITION BY frequency, etf_id ORDER BY max(dt)) AS previous_dt
    FROM etf_holdings, (VALUES ('week'), ('month')) f(frequency)
    GROUP BY frequency, period_start, etf_id
    QUALIFY previous_dt IS NOT NULL
),
later AS (SELECT * FROM closings JOIN etf_holdings USING (etf_id) WHERE dt = closing_dt),
earlier AS (SELECT * FROM closings JOIN etf_holdings USING (etf_id) WHERE dt = previous_dt)
SELECT frequency, period_start, etf_id, stock_id, closing_dt AS dt, previous_dt,
       if(l.dt IS NULL, 0, l.num_shares) - if(e.dt IS NULL, 0, e.num_shares) AS shares_change,
       if(l.dt IS NULL, 0, l.market_value) - if(e.dt IS NULL, 0, e.market_value) AS market_val_change
FROM later l FULL JOIN earlier e USING (frequency, period_start, etf_id, stock_id, closing_dt, previous_dt)
WHERE shares_change <> 0
