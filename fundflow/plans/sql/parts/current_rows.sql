-- Each fund's holdings on its own greatest date.
SELECT * FROM etf_holdings QUALIFY dt = max(dt) OVER (PARTITION BY etf_id)
