SELECT etf_id, stock_id, dt,
       (rank() OVER (PARTITION BY etf_id, dt ORDER BY shares_change DESC NULLS FIRST))::INT AS change_rank,
       shares_change, market_val_change
FROM ${parts/daily_changes}
QUALIFY change_rank <= 5 AND shares_change <> 0
