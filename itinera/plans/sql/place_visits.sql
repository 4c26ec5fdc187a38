WITH legs AS (
  SELECT * FROM (
    SELECT artifact_id, year, lat, lon, lag(lat) OVER w AS lat_start, lag(lon) OVER w AS lon_start,
           row_number() OVER w AS n
    FROM waypoints WINDOW w AS (PARTITION BY artifact_id ORDER BY year, seq))
  WHERE n > 1 AND year BETWEEN 1500 AND 2019),
points AS (SELECT DISTINCT place, lat, lon FROM gazetteer WHERE lat IS NOT NULL AND lon IS NOT NULL),
at_end AS (SELECT l.*, p.place FROM legs l JOIN points p ON p.lat = l.lat AND p.lon = l.lon),
at_start AS (SELECT l.*, p.place FROM legs l JOIN points p ON p.lat = l.lat_start AND p.lon = l.lon_start),
arrived AS (
  SELECT place, count(DISTINCT artifact_id) AS n FROM at_end a
  WHERE NOT EXISTS (SELECT 1 FROM points p WHERE p.place = a.place AND p.lat = a.lat_start AND p.lon = a.lon_start)
  GROUP BY place),
gone AS (
  SELECT place, count(DISTINCT artifact_id) AS n FROM at_start a
  WHERE NOT EXISTS (SELECT 1 FROM points p WHERE p.place = a.place AND p.lat = a.lat AND p.lon = a.lon)
  GROUP BY place)
SELECT g.place, coalesce(a.n, 0), coalesce(l.n, 0)
FROM (SELECT DISTINCT place FROM gazetteer) g
LEFT JOIN arrived a ON a.place = g.place LEFT JOIN gone l ON l.place = g.place
