-- Whether each distinct fetch record is a usable HTML page.
SELECT fetch_id,
       bool_and(coalesce(status = 200, false)
                AND coalesce(lower(content_type) LIKE '%html%', false)
                AND coalesce(regexp_matches(html, '[^\s]'), false)) AS usable
FROM page_fetches
GROUP BY fetch_id
