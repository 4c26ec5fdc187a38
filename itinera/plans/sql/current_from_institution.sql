-- Every museum object is at the museum on the reference date.
WITH g AS (SELECT lat, lon FROM gazetteer WHERE place = 'Halvoran Museum' ORDER BY version DESC LIMIT 1)
SELECT DISTINCT 'museum:' || CASE WHEN artifact_link <> '' AND NOT starts_with(artifact_link, 'http')
       THEN 'https://collections.example.org' || artifact_link ELSE artifact_link END AS artifact_id,
       '2019-07-01' AS date_text, 'Halvoran Museum' AS place_text, (SELECT lat FROM g) AS lat, (SELECT lon FROM g) AS lon,
       'current' AS kind
FROM museum_raw
