-- The first stop of each artifact with at least two rows.
WITH w AS (SELECT artifact_id, artifact_name, CAST(seq AS INTEGER) AS seq, CAST(year AS INTEGER) AS year, lat, lon, image_link FROM waypoints),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY artifact_id ORDER BY year, seq) AS rn,
             COUNT(*) OVER (PARTITION BY artifact_id) AS n FROM w)
SELECT artifact_id, artifact_name, seq, year, lat, lon, image_link FROM r WHERE rn = 1 AND n > 1
