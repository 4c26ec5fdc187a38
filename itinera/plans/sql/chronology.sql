-- All waypoints numbered in (year, artifact_id, seq) order.
WITH w AS (SELECT artifact_id, artifact_name, CAST(seq AS INTEGER) AS seq, CAST(year AS INTEGER) AS year, lat, lon, image_link FROM waypoints)
SELECT *, ROW_NUMBER() OVER (ORDER BY year, artifact_id, seq, lat NULLS FIRST, lon NULLS FIRST,
                                      artifact_name NULLS FIRST, image_link NULLS FIRST) - 1 AS row_no
FROM w
