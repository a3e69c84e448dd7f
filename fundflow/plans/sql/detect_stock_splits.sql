SELECT l.stock_id, l.dt, new_shares, old_shares, count(*) AS n_holders,
       count(*) FILTER (
           10 * l.num_shares * old_shares BETWEEN 9 * e.num_shares * new_shares AND 11 * e.num_shares * new_shares
           AND 10 * l.average_price * new_shares
               BETWEEN 9 * e.average_price * old_shares AND 11 * e.average_price * old_shares
       ) AS n_supporting
FROM etf_holdings l JOIN ${parts/load_dates} d USING (dt)
JOIN etf_holdings e ON e.etf_id = l.etf_id AND e.stock_id = l.stock_id AND e.dt = d.previous_dt,
     (VALUES (2, 1), (3, 1), (4, 1), (5, 1), (10, 1), (1, 2), (1, 3), (1, 4), (1, 5), (1, 10)) r(new_shares, old_shares)
WHERE l.num_shares > 0 AND e.num_shares > 0 AND l.average_price > 0 AND e.average_price > 0
GROUP BY ALL HAVING 2 * n_supporting > n_holders
