-- Distinct member edges of every usable listing response.
WITH chk AS (
  SELECT *, CASE
      WHEN body IS NULL THEN 'null_body'
      WHEN kind IN ('subcategories', 'category_pages', 'page_text', 'page_entity', 'claims')
           AND NOT (json_valid(body) AND ltrim(body) LIKE '{%') THEN 'bad_json'
      WHEN kind IN ('subcategories', 'category_pages') AND json_extract(body, '$.query.categorymembers') IS NULL THEN 'missing_field'
      WHEN kind IN ('page_text', 'page_entity') AND json_extract(body, '$.query.pages') IS NULL THEN 'missing_field'
      WHEN kind = 'claims' AND json_extract(body, '$.results.bindings') IS NULL THEN 'missing_field'
      WHEN kind IN ('collection_index', 'collection_page', 'artifact_page') AND NOT contains(lower(body), '</html>') THEN 'truncated'
    END AS reason
  FROM snapshots),
usable AS (SELECT fetch_seq, url, kind, request_key, body, fetched_at FROM chk WHERE reason IS NULL),
latest AS (SELECT * FROM usable QUALIFY ROW_NUMBER() OVER (PARTITION BY url ORDER BY fetch_seq DESC) = 1),
m AS (SELECT request_key AS parent, CASE WHEN kind = 'subcategories' THEN 'subcat' ELSE 'page' END AS member_type,
             unnest(json_extract_string(body, '$.query.categorymembers[*].title')) AS child
      FROM usable WHERE kind IN ('subcategories', 'category_pages'))
SELECT DISTINCT parent, child, member_type FROM m WHERE child IS NOT NULL
