-- Museum rows with relative object and image links made absolute.
SELECT collection, artifact_name,
  CASE WHEN artifact_link IS NOT NULL AND artifact_link <> '' AND NOT starts_with(artifact_link, 'http')
       THEN 'https://collections.example.org' || artifact_link ELSE artifact_link END AS artifact_link,
  CASE WHEN image_link IS NOT NULL AND image_link <> '' AND NOT starts_with(image_link, 'http')
       THEN 'https://collections.example.org' || image_link ELSE image_link END AS image_link,
  text, creation_info, physical_characteristics, acquired_by, category
FROM museum_raw
