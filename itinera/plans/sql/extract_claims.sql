-- One row per claim binding of the latest usable claims response per URL.
WITH latest AS (
  SELECT * FROM snapshots
  WHERE kind = 'claims' AND body IS NOT NULL AND json_valid(body) AND ltrim(body) LIKE '{%'
    AND json_extract(body, '$.results.bindings') IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY url ORDER BY fetch_seq DESC) = 1),
b AS (SELECT request_key AS entity, unnest(range(CAST(json_array_length(body, '$.results.bindings') AS BIGINT))) AS i, body FROM latest)
SELECT entity, CAST(i AS INTEGER) AS pos,
       json_extract_string(body, '$.results.bindings[' || i || '].wdLabel.value') AS property,
       json_extract_string(body, '$.results.bindings[' || i || '].ps_Label.value') AS value
FROM b
