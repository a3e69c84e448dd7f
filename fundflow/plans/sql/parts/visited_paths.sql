-- Each distinct path with its page's download link. Handles up to three "../" in a link.
WITH wanted AS (
    SELECT path, min(row_id) AS row_id,
           'http://funds.example' || path || '?switchLocale=y&siteEntryPassthrough=true' AS base_url
    FROM product_paths WHERE path IS NOT NULL GROUP BY path
),
newest AS (
    SELECT url AS base_url, regexp_replace(html, '(?is)<!--.*?-->|<script\b.*?</script\s*>', '', 'g') AS html
    FROM product_pages WHERE html IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1
),
anchors AS (
    SELECT *, list_filter(
        regexp_extract_all(html, '(?is)<a\s(?:"[^"]*"|''[^'']*''|[^>"''])*>.*?</a\s*>'),
        lambda anchor: regexp_matches(anchor, '(?i)\shref\s*=') AND contains(
            regexp_replace(regexp_replace(anchor, '<(?:"[^"]*"|''[^'']*''|[^>"''])*>', '', 'g'), '\s+', ' ', 'g'),
            'Download Holdings'
        )
    )[1] AS anchor
    FROM wanted LEFT JOIN newest USING (base_url)
),
joined AS (
    SELECT *, replace(regexp_extract(anchor, '(?i)\shref\s*=\s*("[^"]*"|''[^'']*'')', 1)[2:-2], '&amp;', '&') AS href,
           CASE WHEN regexp_matches(href, '^[A-Za-z]+:') THEN href
                WHEN href LIKE '//%' THEN 'http:' || href
                WHEN href LIKE '/%' THEN 'http://funds.example' || href
                WHEN href LIKE '?%' THEN split_part(base_url, '?', 1) || href
                ELSE regexp_extract(base_url, '^[^?]*/') || href END AS unresolved
    FROM anchors
)
SELECT path, row_id, base_url, html IS NOT NULL AS has_page,
       list_reduce(['', '', ''], lambda url, pass: regexp_replace(url, '/[^/?]+/\.\./', '/'),
                   replace(unresolved, '/./', '/')) AS csv_url
FROM joined
