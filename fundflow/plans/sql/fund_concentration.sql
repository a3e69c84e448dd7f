WITH ranked AS (
    SELECT etf_id, dt, market_value AS value, row_number() OVER w AS place, sum(market_value) OVER w AS so_far,
           sum(market_value) OVER (PARTITION BY etf_id, dt) AS whole, market_value::DOUBLE / whole::DOUBLE AS share
    FROM etf_holdings WHERE market_value > 0
    WINDOW w AS (PARTITION BY etf_id, dt ORDER BY market_value DESC, stock_id)
)
SELECT etf_id, dt, count(*) AS n_positions, sum(value)::DECIMAL(30, 2) AS market_value, max(share) AS largest_share,
       sum(share) FILTER (place <= 10) AS top_ten_share, sum(share * share) AS hhi,
       1 + count(*) FILTER (2 * so_far < whole) AS n_for_half
FROM ranked GROUP BY etf_id, dt
