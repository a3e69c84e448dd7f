SELECT etf_id, stock_id, day AS dt, h.dt AS source_dt, num_shares, weight, market_value, average_price
FROM ${parts/fund_dates} d
JOIN ${parts/weekdays} w ON day > d.dt AND day < d.next_dt
JOIN etf_holdings h USING (etf_id, dt)
