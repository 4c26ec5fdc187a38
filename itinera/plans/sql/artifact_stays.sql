WITH stops AS (
  SELECT artifact_id, CAST(year AS INT) AS year, seq, lat, lon,
         lag(lat) OVER w AS lat_before, lag(lon) OVER w AS lon_before, row_number() OVER w AS n
  FROM waypoints WINDOW w AS (PARTITION BY artifact_id ORDER BY year, seq)),
begins AS (SELECT * FROM stops WHERE n = 1 OR lat <> lat_before OR lon <> lon_before)
SELECT artifact_id, row_number() OVER w - 1, lat, lon, year, lead(year) OVER w
FROM begins WINDOW w AS (PARTITION BY artifact_id ORDER BY year, seq)
