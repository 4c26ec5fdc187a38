-- Stored responses that fail a check, with the first reason that applies.
SELECT fetch_seq, url, kind, reason FROM (
  SELECT fetch_seq, url, kind,
    CASE
      WHEN body IS NULL THEN 'null_body'
      WHEN kind IN ('subcategories', 'category_pages', 'page_text', 'page_entity', 'claims')
           AND NOT (json_valid(body) AND ltrim(body) LIKE '{%') THEN 'bad_json'
      WHEN kind IN ('subcategories', 'category_pages') AND json_extract(body, '$.query.categorymembers') IS NULL THEN 'missing_field'
      WHEN kind IN ('page_text', 'page_entity') AND json_extract(body, '$.query.pages') IS NULL THEN 'missing_field'
      WHEN kind = 'claims' AND json_extract(body, '$.results.bindings') IS NULL THEN 'missing_field'
      WHEN kind IN ('collection_index', 'collection_page', 'artifact_page') AND NOT contains(lower(body), '</html>') THEN 'truncated'
    END AS reason
  FROM snapshots) WHERE reason IS NOT NULL
