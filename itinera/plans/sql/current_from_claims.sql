-- Present location facts from the location claim.
SELECT DISTINCT 'wiki:' || title AS artifact_id, 'current' AS kind, '2019-07-01' AS date_text, location AS place_text
FROM wiki_raw WHERE location IS NOT NULL AND location <> ''
