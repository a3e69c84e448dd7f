SELECT stock_id, symbol, count(*) AS n_funds, sum(num_shares)::DECIMAL(30, 2) AS num_shares,
       sum(market_value)::DECIMAL(30, 2) AS market_value,
       first(etf_id ORDER BY h.num_shares DESC, etf_id) FILTER (h.num_shares > 0) AS top_etf_id,
       max(h.num_shares)::DOUBLE / (sum(h.num_shares) FILTER (h.num_shares > 0))::DOUBLE AS top_share,
       rank() OVER (ORDER BY count(*) DESC) AS popularity_rank
FROM ${parts/latest_rows} h LEFT JOIN stocks ON id = stock_id
GROUP BY stock_id, symbol
