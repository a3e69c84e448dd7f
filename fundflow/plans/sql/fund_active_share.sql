-- The securities that a fund does not hold differ by their whole pool share, 1 - pool_coverage in all.
WITH shares AS (
    SELECT etf_id, dt, market_value::DOUBLE / (sum(market_value) OVER (PARTITION BY etf_id, dt))::DOUBLE AS in_fund,
           (sum(market_value) OVER (PARTITION BY stock_id, dt))::DOUBLE
               / (sum(market_value) OVER (PARTITION BY dt))::DOUBLE AS in_pool
    FROM etf_holdings WHERE market_value > 0
)
SELECT etf_id, dt, count(*) AS n_positions, (sum(abs(in_fund - in_pool)) + 1 - sum(in_pool)) / 2 AS active_share,
       sum(in_pool) AS pool_coverage
FROM shares GROUP BY etf_id, dt
