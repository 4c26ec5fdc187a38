WITH stops AS (
  SELECT artifact_id, CAST(year AS INT) AS year, seq, lat, lon,
         lag(lat) OVER w AS lat_before, lag(lon) OVER w AS lon_before, row_number() OVER w AS n
  FROM waypoints WINDOW w AS (PARTITION BY artifact_id ORDER BY year, seq)),
begins AS (SELECT * FROM stops WHERE n = 1 OR lat <> lat_before OR lon <> lon_before),
stays AS (
  SELECT artifact_id, lat, lon, year AS from_year, lead(year) OVER (PARTITION BY artifact_id ORDER BY year, seq) AS to_year
  FROM begins),
years AS (SELECT lat, lon, from_year AS year FROM stays UNION SELECT lat, lon, to_year FROM stays WHERE to_year IS NOT NULL)
SELECT y.lat, y.lon, y.year, count(DISTINCT s.artifact_id)
FROM years y LEFT JOIN stays s
  ON s.lat = y.lat AND s.lon = y.lon AND s.from_year <= y.year AND (s.to_year IS NULL OR s.to_year > y.year)
GROUP BY ALL
