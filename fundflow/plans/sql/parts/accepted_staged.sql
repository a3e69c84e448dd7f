-- The staged rows of sound batches, with measures rounded from their printed form.
SELECT row_id, etf_id, stock_id, dt,
       TRY_CAST(round_even(TRY_CAST(num_shares::VARCHAR AS DECIMAL(38, 19)), 2) AS DECIMAL(20, 2)) AS num_shares,
       TRY_CAST(round_even(TRY_CAST(weight::VARCHAR AS DECIMAL(38, 30)), 6) AS DECIMAL(12, 6)) AS weight,
       TRY_CAST(round_even(TRY_CAST(market_value::VARCHAR AS DECIMAL(38, 19)), 2) AS DECIMAL(20, 2)) AS market_value,
       TRY_CAST(round_even(TRY_CAST(average_price::VARCHAR AS DECIMAL(38, 19)), 2) AS DECIMAL(20, 2)) AS average_price
FROM (SELECT DISTINCT * FROM staged_holdings)
QUALIFY bool_and(
    (dt IS NOT NULL AND etf_id IN (SELECT id FROM stocks) AND stock_id IN (SELECT id FROM stocks)) IS TRUE
) OVER (PARTITION BY batch_id)
