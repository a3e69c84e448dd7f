-- Each catalog URL followed, one redirect at a time, to its last response.
WITH RECURSIVE responses AS (
    SELECT *, status IN (301, 302, 303, 307, 308) AND redirect_url IS NOT NULL AS redirects FROM download_responses
),
requests AS (
    SELECT etf_id, csv_url AS url, 0 AS hops FROM etf_urls
    UNION ALL
    SELECT etf_id, redirect_url, hops + 1 FROM requests JOIN responses USING (url) WHERE redirects AND hops < 30
)
SELECT etf_id, DATE '2025-02-14' AS dt,
       CASE WHEN status IS NULL THEN 'no_response' WHEN redirects THEN 'too_many_redirects'
            ELSE 'landed' END AS outcome,
       if(outcome = 'landed', etf_id || '.csv', NULL) AS file_name,
       if(outcome = 'landed', status, NULL) AS status,
       if(outcome = 'landed', coalesce(body, ''), NULL) AS content
FROM requests LEFT JOIN responses USING (url)
QUALIFY hops = max(hops) OVER (PARTITION BY etf_id)
