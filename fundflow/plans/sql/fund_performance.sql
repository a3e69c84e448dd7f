WITH steps AS (
    SELECT etf_id, dt, count(*) AS n, sum(shares0 * price1)::DOUBLE / sum(shares0 * price0)::DOUBLE AS factor
    FROM ${parts/fund_steps}
    WHERE shares0 > 0 AND price0 > 0 AND price1 > 0 AND 2 * price0 <= 3 * price1 AND 2 * price1 <= 3 * price0
    GROUP BY etf_id, dt
),
levels AS (
    SELECT etf_id, dt, coalesce(n, 0) AS n_positions, coalesce(factor, 1) AS growth,
           100 * product(growth) OVER (PARTITION BY etf_id ORDER BY dt) AS index_level
    FROM ${parts/fund_dates} LEFT JOIN steps USING (etf_id, dt)
)
SELECT *, index_level / max(index_level) OVER (PARTITION BY etf_id ORDER BY dt) AS peak_ratio FROM levels
