-- The listing rows that win a symbol that is not stored.
SELECT * FROM ${parts/accepted_listings} ANTI JOIN stocks USING (symbol)
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY priority, row_id) = 1
