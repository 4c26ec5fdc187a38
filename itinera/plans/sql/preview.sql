-- The first five waypoints in (artifact_id, seq, year) order.
WITH w AS (SELECT artifact_id, artifact_name, CAST(seq AS INTEGER) AS seq, CAST(year AS INTEGER) AS year, lat, lon, image_link FROM waypoints),
n AS (SELECT *, ROW_NUMBER() OVER (ORDER BY artifact_id, seq, year, artifact_name NULLS FIRST, lat NULLS FIRST,
                                            lon NULLS FIRST, image_link NULLS FIRST) - 1 AS row_no FROM w)
SELECT * FROM n WHERE row_no < 5
