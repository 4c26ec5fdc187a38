-- A point and a two-point path (longitude first) per leg of 1500..2019.
WITH w AS (SELECT artifact_id, CAST(seq AS INTEGER) AS seq, CAST(year AS INTEGER) AS year, lat, lon FROM waypoints),
p AS (SELECT *, LAG(lat) OVER o AS lat_start, LAG(lon) OVER o AS lon_start, ROW_NUMBER() OVER o AS rn
      FROM w WINDOW o AS (PARTITION BY artifact_id ORDER BY year, seq))
SELECT artifact_id, seq, year, [lon, lat] AS point, [[lon_start, lat_start], [lon, lat]] AS path
FROM p WHERE rn > 1 AND year BETWEEN 1500 AND 2019
