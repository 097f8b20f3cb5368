-- One row per result among the first 10 of each distinct response whose body parses.
WITH r AS (SELECT DISTINCT ON (response_id) * FROM serp_responses ORDER BY response_id),
v AS (
  SELECT response_id, query_id, query, source_url, provider,
         CASE WHEN body IS NOT NULL AND json_valid(body) THEN
           CASE provider WHEN 'web_api' THEN json_extract(body, '$.web.results')
                         WHEN 'organic_api' THEN json_extract(body, '$.organic_results') END
         END AS lst
  FROM r),
items AS (
  SELECT response_id, query_id, query, source_url, provider, lst,
         unnest(range(CAST(least(json_array_length(lst), 10) AS BIGINT))) AS i
  FROM v WHERE json_type(lst) = 'ARRAY')
SELECT response_id, query_id, query, source_url, provider, CAST(i + 1 AS INTEGER) AS rank,
       coalesce(json_extract_string(lst, '$[' || i || '].' || CASE provider WHEN 'web_api' THEN 'url' ELSE 'link' END), '') AS url,
       coalesce(json_extract_string(lst, '$[' || i || '].title'), '') AS title,
       coalesce(json_extract_string(lst, '$[' || i || '].' || CASE provider WHEN 'web_api' THEN 'description' ELSE 'snippet' END), '') AS snippet
FROM items
