-- Stable short ids of page URLs and of lower-cased queries.
SELECT 'page' AS kind, url AS value, substr(sha1(url), 1, 16) AS id FROM (SELECT DISTINCT url FROM page_fetches)
UNION ALL
SELECT 'query' AS kind, query AS value, substr(sha1(lower(query)), 1, 16) AS id
FROM (SELECT DISTINCT query FROM serp_responses)
