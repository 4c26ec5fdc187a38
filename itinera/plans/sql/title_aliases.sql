-- Each artifact's greatest name as a lower-case keyword without a trailing ' (...)'.
WITH r AS (
  SELECT 'wiki:' || title AS artifact_id, title AS name FROM wiki_raw
  UNION ALL
  SELECT 'museum:' || CASE WHEN artifact_link <> '' AND NOT starts_with(artifact_link, 'http')
         THEN 'https://collections.example.org' || artifact_link ELSE artifact_link END, artifact_name FROM museum_raw),
a AS (SELECT artifact_id,
             lower(regexp_replace(regexp_replace(max(name), ' \([^()]*\)$', ''),
                   '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g')) AS alias
      FROM r GROUP BY artifact_id)
SELECT artifact_id, alias FROM a WHERE alias IS NOT NULL AND alias <> ''
