-- One cleaned document per artifact: the greatest text, cut before the first
-- 'Bibliography', stripped, newlines to '. ', tabs removed.
WITH r AS (
  SELECT 'wiki:' || title AS artifact_id, text FROM wiki_raw
  UNION ALL
  SELECT 'museum:' || CASE WHEN artifact_link <> '' AND NOT starts_with(artifact_link, 'http')
         THEN 'https://collections.example.org' || artifact_link ELSE artifact_link END, text FROM museum_raw)
SELECT artifact_id,
       replace(replace(regexp_replace(split_part(max(text), 'Bibliography', 1),
               '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g'), chr(10), '. '), chr(9), '') AS text
FROM r GROUP BY artifact_id
