SELECT etf AS etf_symbol, etf_name, stock AS stock_symbol, stock_name, shares_change AS change_in_shares,
       market_val_change AS change_in_market_value_usd, dt AS date_of_change, stock_id
FROM ${top_movers}
QUALIFY etf = min(etf) OVER ()
