WITH positions AS (
    SELECT etf_id, coalesce(country, 'unknown') AS land, coalesce(exchange, 'unknown') AS venue,
           coalesce(market_value, 0) AS value, coalesce(weight, 0) AS part,
           sum(market_value) OVER (PARTITION BY etf_id) AS whole
    FROM ${parts/current_rows} LEFT JOIN stocks ON id = stock_id
)
SELECT etf_id, level, if(level LIKE 'country%', land, 'all') AS country,
       if(level LIKE '%exchange', venue, 'all') AS exchange, count(*) AS n_positions,
       sum(value)::DECIMAL(30, 2) AS market_value, sum(part)::DECIMAL(22, 6) AS weight,
       sum(value)::DOUBLE / nullif(max(whole), 0)::DOUBLE AS value_share
FROM positions, (VALUES ('country_exchange'), ('country'), ('exchange'), ('fund')) levels(level)
GROUP BY ALL
