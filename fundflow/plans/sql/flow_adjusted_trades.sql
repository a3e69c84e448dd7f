WITH continuing AS (
    SELECT *, (previous_shares + shares_change)::DECIMAL(20, 2) AS num_shares,
           num_shares::DOUBLE / previous_shares::DOUBLE AS share_ratio
    FROM ${parts/daily_changes}
    WHERE dt = (SELECT max(dt) FROM etf_holdings) AND previous_shares > 0 AND num_shares > 0
)
SELECT etf_id, stock_id, dt, num_shares, share_ratio, median(share_ratio) OVER (PARTITION BY etf_id) AS flow_factor,
       previous_shares * flow_factor AS expected_shares, share_ratio / flow_factor AS active_ratio
FROM continuing
QUALIFY count(*) OVER (PARTITION BY etf_id) >= 3
