-- Fetch identity of each distinct crawled URL: scheme and authority lower-cased, fragment dropped.
WITH u AS (SELECT DISTINCT url FROM page_fetches),
p AS (
  SELECT url,
         regexp_extract(url, '^(?:([A-Za-z][A-Za-z0-9+.\-]*):)?(//([^/?#]*))?([^?#]*)(\?([^#]*))?(#.*)?$', 1) AS s,
         regexp_extract(url, '^(?:([A-Za-z][A-Za-z0-9+.\-]*):)?(//([^/?#]*))?([^?#]*)(\?([^#]*))?(#.*)?$', 2) AS a2,
         regexp_extract(url, '^(?:([A-Za-z][A-Za-z0-9+.\-]*):)?(//([^/?#]*))?([^?#]*)(\?([^#]*))?(#.*)?$', 3) AS a,
         regexp_extract(url, '^(?:([A-Za-z][A-Za-z0-9+.\-]*):)?(//([^/?#]*))?([^?#]*)(\?([^#]*))?(#.*)?$', 4) AS pth,
         regexp_extract(url, '^(?:([A-Za-z][A-Za-z0-9+.\-]*):)?(//([^/?#]*))?([^?#]*)(\?([^#]*))?(#.*)?$', 6) AS q
  FROM u)
SELECT url,
       (CASE WHEN s <> '' THEN lower(s) || ':' ELSE '' END)
       || (CASE WHEN a2 <> '' THEN '//' || lower(a) ELSE '' END)
       || pth
       || (CASE WHEN q <> '' THEN '?' || q ELSE '' END) AS normalized
FROM p
