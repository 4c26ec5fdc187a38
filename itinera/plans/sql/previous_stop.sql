-- Every waypoint with the coordinates of the stop before it in (year, seq) order.
WITH w AS (SELECT artifact_id, artifact_name, CAST(seq AS INTEGER) AS seq, CAST(year AS INTEGER) AS year, lat, lon, image_link FROM waypoints)
SELECT artifact_id, artifact_name, seq, year, lat, lon, image_link,
       LAG(lat) OVER o AS lat_start, LAG(lon) OVER o AS lon_start
FROM w WINDOW o AS (PARTITION BY artifact_id ORDER BY year, seq)
