-- Legs of 1500..2019 with their year placed on a 0..1 scale over those legs.
WITH w AS (SELECT artifact_id, artifact_name, CAST(seq AS INTEGER) AS seq, CAST(year AS INTEGER) AS year, lat, lon, image_link FROM waypoints),
p AS (SELECT *, LAG(lat) OVER o AS lat_start, LAG(lon) OVER o AS lon_start, ROW_NUMBER() OVER o AS rn
      FROM w WINDOW o AS (PARTITION BY artifact_id ORDER BY year, seq)),
l AS (SELECT artifact_id, artifact_name, seq, year, lat, lon, image_link, lat_start, lon_start FROM p
      WHERE rn > 1 AND year BETWEEN 1500 AND 2019)
SELECT l.*, CASE WHEN b.hi = b.lo THEN NULL ELSE CAST(l.year - b.lo AS DOUBLE) / (b.hi - b.lo) END AS year_scaled
FROM l, (SELECT MIN(year) AS lo, MAX(year) AS hi FROM l) b
