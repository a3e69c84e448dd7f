SELECT etf_id, stock_id, dt, average_price, price AS median_price, n_funds,
       average_price::DOUBLE / price::DOUBLE AS price_ratio
FROM etf_holdings JOIN ${parts/daily_prices} USING (stock_id, dt)
WHERE average_price > 0 AND n_funds >= 3 AND 20 * abs(average_price - price) > price
