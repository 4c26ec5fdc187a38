-- Legs counted per arrival decade and (start, end) coordinate pair.
WITH w AS (SELECT artifact_id, CAST(seq AS INTEGER) AS seq, CAST(year AS INTEGER) AS year, lat, lon FROM waypoints),
p AS (SELECT *, LAG(lat) OVER o AS lat_start, LAG(lon) OVER o AS lon_start, ROW_NUMBER() OVER o AS rn
      FROM w WINDOW o AS (PARTITION BY artifact_id ORDER BY year, seq))
SELECT CAST(floor(year / 10.0) * 10 AS INTEGER) AS decade, lat_start, lon_start, lat, lon, COUNT(*) AS n_legs
FROM p WHERE rn > 1 GROUP BY ALL
