-- Both raw tables in one record shape.
SELECT 'wiki' AS source, 'wiki:' || title AS artifact_id, title AS artifact_name, NULLIF(image, '') AS image_link, text FROM wiki_raw
UNION ALL
SELECT 'museum', 'museum:' || CASE WHEN artifact_link <> '' AND NOT starts_with(artifact_link, 'http')
       THEN 'https://collections.example.org' || artifact_link ELSE artifact_link END,
       artifact_name, NULLIF(image_link, ''), text FROM museum_raw
