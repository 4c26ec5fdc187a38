-- Sentences of each cleaned document: pieces before each period, with the period.
WITH r AS (
  SELECT 'wiki:' || title AS artifact_id, text FROM wiki_raw
  UNION ALL
  SELECT 'museum:' || CASE WHEN artifact_link <> '' AND NOT starts_with(artifact_link, 'http')
         THEN 'https://collections.example.org' || artifact_link ELSE artifact_link END, text FROM museum_raw),
d AS (SELECT artifact_id,
             replace(replace(regexp_replace(split_part(max(text), 'Bibliography', 1),
                     '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g'), chr(10), '. '), chr(9), '') AS text
      FROM r GROUP BY artifact_id),
p AS (SELECT artifact_id, string_split(text, '.') AS parts FROM d WHERE text IS NOT NULL),
e AS (SELECT artifact_id, generate_subscripts(parts, 1) AS i, unnest(parts) AS piece, len(parts) AS n FROM p)
SELECT artifact_id, CAST(i - 1 AS INTEGER) AS sent_no, piece || '.' AS sentence FROM e WHERE i < n
