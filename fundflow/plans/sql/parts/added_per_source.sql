-- What each source would add to the master if it were loaded alone.
SELECT (SELECT coalesce(max(id), 0) FROM stocks) + row_number() OVER (PARTITION BY source ORDER BY row_id) AS id,
       symbol, name, exchange, country, ipo_year, source
FROM (
    SELECT * FROM ${parts/accepted_listings} ANTI JOIN stocks USING (symbol)
    QUALIFY row_id = min(row_id) OVER (PARTITION BY source, symbol)
)
