-- The first 100 legs in (year, artifact_id, seq) order.
WITH w AS (SELECT artifact_id, artifact_name, CAST(seq AS INTEGER) AS seq, CAST(year AS INTEGER) AS year, lat, lon, image_link FROM waypoints),
p AS (SELECT *, LAG(lat) OVER o AS lat_start, LAG(lon) OVER o AS lon_start, ROW_NUMBER() OVER o AS rn
      FROM w WINDOW o AS (PARTITION BY artifact_id ORDER BY year, seq)),
n AS (SELECT artifact_id, artifact_name, seq, year, lat, lon, image_link, lat_start, lon_start,
             CAST(ROW_NUMBER() OVER (ORDER BY year, artifact_id, seq, lat NULLS FIRST, lon NULLS FIRST,
                  artifact_name NULLS FIRST, image_link NULLS FIRST, lat_start NULLS FIRST, lon_start NULLS FIRST) - 1 AS INTEGER) AS row_no
      FROM p WHERE rn > 1)
SELECT * FROM n WHERE row_no < 100
