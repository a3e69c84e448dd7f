WITH RECURSIVE members AS (
    SELECT etf_id, stock_id, count(*) OVER (PARTITION BY etf_id) AS size FROM ${parts/latest_rows}
),
links AS (
    SELECT a.etf_id AS one, b.etf_id AS other FROM members a JOIN members b USING (stock_id)
    GROUP BY a.etf_id, b.etf_id, a.size, b.size HAVING 10 * count(*) >= 7 * (a.size + b.size - count(*))
),
reached AS (SELECT * FROM links UNION SELECT r.one, l.other FROM reached r JOIN links l ON l.one = r.other)
SELECT one AS etf_id, min(other) AS family_id, count(*) AS family_size FROM reached GROUP BY one
