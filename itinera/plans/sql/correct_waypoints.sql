-- Waypoints at earlier coordinates of exactly one place, moved to its newest ones.
WITH a AS (
  SELECT regexp_replace(address, '^\s+|\s+$', '', 'g') AS place, lat, lon
  FROM geocode_log WHERE status = 'OK' AND lat IS NOT NULL AND lon IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY regexp_replace(address, '^\s+|\s+$', '', 'g')
                             ORDER BY looked_up_at DESC, lookup_id DESC) = 1),
l AS (SELECT * FROM gazetteer QUALIFY ROW_NUMBER() OVER (PARTITION BY place ORDER BY version DESC) = 1),
-- A place's newest coordinates are those of its newest answer, if it has one.
n AS (SELECT l.place, COALESCE(a.lat, l.lat) AS lat, COALESCE(a.lon, l.lon) AS lon FROM l LEFT JOIN a USING (place))
SELECT w.artifact_id, w.artifact_name, w.seq, CAST(w.year AS INT) AS year,
       CASE WHEN p.places = 1 AND n.lat IS NOT NULL AND n.lon IS NOT NULL THEN n.lat ELSE w.lat END AS lat,
       CASE WHEN p.places = 1 AND n.lat IS NOT NULL AND n.lon IS NOT NULL THEN n.lon ELSE w.lon END AS lon,
       w.image_link
FROM waypoints w
LEFT JOIN (SELECT lat, lon, COUNT(DISTINCT place) AS places, MIN(place) AS place
           FROM gazetteer GROUP BY lat, lon) p ON w.lat = p.lat AND w.lon = p.lon
LEFT JOIN n ON n.place = p.place
