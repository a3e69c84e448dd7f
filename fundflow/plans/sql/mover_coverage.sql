WITH counts AS (
    SELECT etf_id, count(*) - count(shares_change) AS n_uncompared, count(*) FILTER (shares_change > 0) AS n_bought,
           count(*) FILTER (shares_change = 0) AS n_unchanged, count(*) FILTER (shares_change < 0) AS n_sold
    FROM ${holding_changes} GROUP BY etf_id
),
before AS (SELECT etf_id, stock_id FROM etf_holdings WHERE dt = (SELECT max(previous_dt) FROM ${parts/load_dates})),
now AS (SELECT etf_id, stock_id FROM ${parts/latest_rows}),
funds AS (
    SELECT *, (SELECT count(*) FROM (FROM now EXCEPT FROM before) o WHERE o.etf_id = counts.etf_id) AS n_opened,
           (SELECT count(*) FROM (FROM before EXCEPT FROM now) c WHERE c.etf_id = counts.etf_id) AS n_closed
    FROM counts
)
SELECT etf_id,
       CASE WHEN etf_id IN (SELECT etf_id FROM ${top_movers}) THEN 'shown'
            WHEN funds.etf_id IS NULL THEN 'missed_latest_load'
            WHEN earlier.etf_id IS NULL THEN 'missed_previous_load'
            WHEN n_bought + n_sold > 0 THEN 'crowded_out'
            WHEN n_opened + n_closed > 0 THEN 'only_opened_or_closed' ELSE 'no_trades' END AS status,
       n_uncompared, n_bought, n_unchanged, n_sold, n_opened, n_closed
FROM funds FULL JOIN (SELECT DISTINCT etf_id FROM before) earlier USING (etf_id)
