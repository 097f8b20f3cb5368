-- The accepted page store: one row per usable fetch id, body length in code points.
SELECT fetch_id, any_value(url) AS url, any_value(domain) AS domain, any_value(fetched_at) AS fetched_at,
       CAST(length(any_value(html)) AS BIGINT) AS content_length, any_value(html) AS html
FROM page_fetches
WHERE status = 200 AND lower(content_type) LIKE '%html%' AND regexp_matches(html, '[^\s]')
GROUP BY fetch_id
