-- Coordinates per legacy fact: embedded, else the newest gazetteer answer.
WITH facts AS (
  SELECT source_file, artifact_name, image_link, CAST(i - 1 AS INTEGER) AS pos, g FROM (
    SELECT source_file, artifact_name, image_link, generate_subscripts(gs, 1) AS i, unnest(gs) AS g FROM (
      SELECT source_file, artifact_name, image_link,
             regexp_extract_all(transitions, '\{(?:\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(?:\.\d+)?|[+-]?\d{4,}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d+)?Z|[^:{}]*):\s*(?:\{''lat'':[^{}]*\}|[^{}]*)\}') AS gs
      FROM legacy_prepared WHERE transitions IS NOT NULL))),
parsed AS (
  SELECT source_file, artifact_name, image_link, pos,
         regexp_extract(g, '^\{(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(?:\.\d+)?|[+-]?\d{4,}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d+)?Z|[^:{}]*):\s*(\{''lat'':[^{}]*\}|[^{}]*)\}$', 1) AS d,
         regexp_extract(g, '^\{(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(?:\.\d+)?|[+-]?\d{4,}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d+)?Z|[^:{}]*):\s*(\{''lat'':[^{}]*\}|[^{}]*)\}$', 2) AS rest
  FROM facts),
legacy AS (
  SELECT source_file, artifact_name, image_link, pos,
         regexp_replace(d, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') AS date_text,
         CASE WHEN NOT starts_with(rest, '{') THEN regexp_replace(rest, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') END AS place_text,
         CASE WHEN starts_with(rest, '{') THEN TRY_CAST(trim(regexp_extract(rest, '''lat'':\s*([^,}]+)', 1)) AS DOUBLE) END AS lat,
         CASE WHEN starts_with(rest, '{') THEN TRY_CAST(trim(regexp_extract(rest, '''lng'':\s*([^,}]+)', 1)) AS DOUBLE) END AS lon
  FROM parsed), gaz AS (SELECT * FROM gazetteer QUALIFY ROW_NUMBER() OVER (PARTITION BY place ORDER BY version DESC) = 1)
SELECT l.source_file, l.artifact_name, l.image_link, l.pos, l.date_text, l.place_text,
  CASE WHEN l.lat IS NOT NULL AND l.lon IS NOT NULL THEN l.lat WHEN g.lat IS NOT NULL AND g.lon IS NOT NULL THEN g.lat END AS lat,
  CASE WHEN l.lat IS NOT NULL AND l.lon IS NOT NULL THEN l.lon WHEN g.lat IS NOT NULL AND g.lon IS NOT NULL THEN g.lon END AS lon,
  CASE WHEN l.lat IS NOT NULL AND l.lon IS NOT NULL THEN 'embedded' WHEN g.lat IS NOT NULL AND g.lon IS NOT NULL THEN 'gazetteer' END AS resolved_by
FROM legacy l LEFT JOIN gaz g ON regexp_replace(l.place_text, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') = g.place
