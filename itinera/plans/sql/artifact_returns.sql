WITH stops AS (
  SELECT artifact_id, CAST(year AS INT) AS year, seq, lat, lon,
         lag(lat) OVER w AS lat_before, lag(lon) OVER w AS lon_before, row_number() OVER w AS n
  FROM waypoints WINDOW w AS (PARTITION BY artifact_id ORDER BY year, seq)),
begins AS (SELECT * FROM stops WHERE n = 1 OR lat <> lat_before OR lon <> lon_before),
stays AS (
  SELECT artifact_id, row_number() OVER w - 1 AS stay_no, lat, lon, year AS from_year, lead(year) OVER w AS to_year
  FROM begins WINDOW w AS (PARTITION BY artifact_id ORDER BY year, seq))
SELECT s.artifact_id, s.stay_no, s.lat, s.lon, max_by(e.to_year, e.stay_no), s.from_year
FROM stays s JOIN stays e
  ON e.artifact_id = s.artifact_id AND e.lat = s.lat AND e.lon = s.lon AND e.stay_no < s.stay_no
GROUP BY ALL
