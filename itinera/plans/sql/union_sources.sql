-- Both raw tables stacked by column name, duplicates kept.
SELECT 'wiki' AS source, category, title, text, entity, location, inception, image, discovery, country,
       NULL AS collection, NULL AS artifact_name, NULL AS artifact_link, NULL AS image_link, NULL AS creation_info,
       NULL AS physical_characteristics, NULL AS acquired_by FROM wiki_raw
UNION ALL
SELECT 'museum', category, NULL, text, NULL, NULL, NULL, NULL, NULL, NULL, collection, artifact_name, artifact_link,
       image_link, creation_info, physical_characteristics, acquired_by FROM museum_raw
