SELECT etf_id, stock_id, dt, previous_dt,
       CASE WHEN held0 THEN 'closed' WHEN first_dt < dt THEN 'reopened' ELSE 'opened' END AS event,
       if(held0, shares0, shares1) AS num_shares, if(held0, value0, value1) AS market_value
FROM ${parts/fund_steps}
JOIN (SELECT etf_id, stock_id, min(dt) AS first_dt FROM etf_holdings GROUP BY ALL) USING (etf_id, stock_id)
WHERE held0 <> held1
