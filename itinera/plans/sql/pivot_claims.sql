-- The five kept claims per entity, each the value at the greatest position.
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
b AS (SELECT request_key AS entity, unnest(range(CAST(json_array_length(body, '$.results.bindings') AS BIGINT))) AS i, body
      FROM latest WHERE kind = 'claims'),
c AS (SELECT entity, i AS pos,
             json_extract_string(body, '$.results.bindings[' || i || '].wdLabel.value') AS property,
             json_extract_string(body, '$.results.bindings[' || i || '].ps_Label.value') AS value FROM b)
SELECT entity,
  arg_max(value, pos) FILTER (WHERE property = 'location') AS location,
  arg_max(value, pos) FILTER (WHERE property = 'inception') AS inception,
  arg_max(value, pos) FILTER (WHERE property = 'image') AS image,
  arg_max(value, pos) FILTER (WHERE property = 'country') AS country,
  arg_max(value, pos) FILTER (WHERE property = 'location of discovery') AS discovery
FROM c GROUP BY entity
