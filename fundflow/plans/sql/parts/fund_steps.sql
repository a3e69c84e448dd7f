-- Every snapshot but a fund's first, fully joined with the one before. Suffix 0 is earlier, 1 later.
WITH dates AS ${parts/fund_dates},
later AS (SELECT * FROM etf_holdings JOIN dates USING (etf_id, dt) WHERE previous_dt IS NOT NULL),
earlier AS (
    SELECT h.* EXCLUDE (dt), d.next_dt AS dt, h.dt AS previous_dt
    FROM etf_holdings h JOIN dates d USING (etf_id, dt) WHERE d.next_dt IS NOT NULL
)
SELECT etf_id, stock_id, dt, previous_dt,
       e.holding_id IS NOT NULL AS held0, l.holding_id IS NOT NULL AS held1,
       e.num_shares AS shares0, l.num_shares AS shares1,
       e.market_value AS value0, l.market_value AS value1,
       e.average_price AS price0, l.average_price AS price1,
       if(held1, shares1, 0) - if(held0, shares0, 0) AS shares_change
FROM later l FULL JOIN earlier e USING (etf_id, stock_id, dt, previous_dt)
