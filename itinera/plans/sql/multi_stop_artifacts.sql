-- Waypoints of artifacts with at least two rows.
WITH w AS (SELECT artifact_id, artifact_name, CAST(seq AS INTEGER) AS seq, CAST(year AS INTEGER) AS year, lat, lon, image_link FROM waypoints)
SELECT * FROM w WHERE artifact_id IN (SELECT artifact_id FROM w GROUP BY artifact_id HAVING COUNT(*) > 1)
