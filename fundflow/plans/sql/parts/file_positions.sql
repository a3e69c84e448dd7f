-- Kept lines rolled up per file and stock. Numbers are whole billionths, rounded half to even by hand.
WITH numbers AS (
    SELECT file_id, etf_id, stock_id, dt, measure,
           if(regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'),
              (TRY_CAST(trim(text) AS DECIMAL(28, 9)) * 1000000000)::HUGEINT, NULL) AS billionths
    FROM (
        UNPIVOT (
            SELECT file_id, etf_id, stock_id, dt, weight_pct, replace(COLUMNS('^(shares|market_value|price)$'), ',', '')
            FROM ${parts/judged_lines} ANTI JOIN ignored_funds USING (etf_id)
            WHERE fate = 'kept' AND etf_id IN (SELECT id FROM stocks)
        ) ON shares, weight_pct, market_value, price INTO NAME measure VALUE text
    )
),
rounded AS (
    SELECT file_id, etf_id, stock_id, dt, measure, sum(billionths) AS exact,
           CASE measure WHEN 'weight_pct' THEN 100000 WHEN 'price' THEN 10000000 * count(*) ELSE 10000000 END AS unit,
           sign(exact) * ((2 * abs(exact) + unit - 1 + abs(exact) // unit % 2) // (2 * unit)) AS units,
           count(billionths) = count(*)
               AND abs(units) < if(measure = 'weight_pct', 1000000000000, 1000000000000000000) AS is_valid
    FROM numbers GROUP BY file_id, etf_id, stock_id, dt, measure
),
valid AS (SELECT * REPLACE (if(is_valid, units, NULL)::BIGINT AS units) FROM rounded)
SELECT etf_id, stock_id, dt,
       (max(units) FILTER (measure = 'shares') * 0.01)::DECIMAL(20, 2) AS num_shares,
       (max(units) FILTER (measure = 'weight_pct') * 0.000001)::DECIMAL(12, 6) AS weight,
       (max(units) FILTER (measure = 'market_value') * 0.01)::DECIMAL(20, 2) AS market_value,
       (max(units) FILTER (measure = 'price') * 0.01)::DECIMAL(20, 2) AS average_price,
       file_id, bool_and(bool_and(is_valid)) OVER (PARTITION BY file_id) AS is_accepted
FROM valid GROUP BY file_id, etf_id, stock_id, dt
