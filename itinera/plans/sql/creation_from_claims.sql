-- Creation facts from the inception and country claims.
SELECT DISTINCT 'wiki:' || title AS artifact_id, 'creation' AS kind, inception AS date_text, country AS place_text
FROM wiki_raw WHERE inception IS NOT NULL AND inception <> '' AND country IS NOT NULL AND country <> ''
