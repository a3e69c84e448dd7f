SELECT path,
       CASE WHEN NOT has_page THEN 'no_page' WHEN csv_url IS NULL THEN 'no_link'
            WHEN etf_id IS NULL THEN 'unresolved' WHEN etf_id IN (SELECT etf_id FROM etf_urls) THEN 'stored'
            WHEN row_id > min(row_id) OVER (PARTITION BY etf_id) THEN 'shadowed' ELSE 'added' END AS outcome,
       ticker, etf_id
FROM ${parts/resolved_paths}
