WITH objects AS (
  SELECT DISTINCT collection, 'museum:' || CASE WHEN artifact_link = '' OR starts_with(artifact_link, 'http')
         THEN artifact_link ELSE 'https://collections.example.org' || artifact_link END AS artifact_id
  FROM museum_raw),
first_stops AS (
  SELECT artifact_id, lat, lon FROM waypoints
  QUALIFY row_number() OVER (PARTITION BY artifact_id ORDER BY year, seq) = 1)
SELECT collection, lat, lon, count(*) FROM objects JOIN first_stops USING (artifact_id) GROUP BY ALL
