SELECT stock_id, dt, count(*) FILTER (shares_change > 0) AS n_buyers, count(*) FILTER (shares_change < 0) AS n_sellers,
       coalesce(sum(shares_change) FILTER (shares_change > 0), 0)::DECIMAL(30, 2) AS shares_bought,
       coalesce(-sum(shares_change) FILTER (shares_change < 0), 0)::DECIMAL(30, 2) AS shares_sold,
       (shares_bought - shares_sold)::DECIMAL(30, 2) AS net_shares
FROM ${parts/fund_steps} JOIN ${parts/load_dates} USING (dt, previous_dt)
WHERE shares_change <> 0 GROUP BY stock_id, dt
