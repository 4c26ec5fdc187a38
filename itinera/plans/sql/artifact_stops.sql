-- Every stop of each artifact, numbered in (year, seq) order.
WITH w AS (SELECT artifact_id, CAST(year AS INTEGER) AS year, CAST(seq AS INTEGER) AS seq, lat, lon FROM waypoints)
SELECT artifact_id, CAST(ROW_NUMBER() OVER (PARTITION BY artifact_id ORDER BY year, seq, lat NULLS FIRST, lon NULLS FIRST) - 1 AS INTEGER) AS stop_no,
       year, lat, lon
FROM w
