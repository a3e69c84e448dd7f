SELECT *, 'stored' AS origin FROM etf_urls
UNION ALL
SELECT etf_id, csv_url, base_url, origin
FROM ${parts/resolved_paths} ANTI JOIN etf_urls USING (etf_id)
WHERE etf_id IS NOT NULL
QUALIFY row_id = min(row_id) OVER (PARTITION BY etf_id)
