-- Smallest leg year and largest, capped at 2019.
WITH w AS (SELECT artifact_id, CAST(seq AS INTEGER) AS seq, CAST(year AS INTEGER) AS year FROM waypoints),
p AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY artifact_id ORDER BY year, seq) AS rn FROM w)
SELECT CAST(MIN(year) AS INTEGER) AS min_year,
       CAST(CASE WHEN MAX(year) > 2019 THEN 2019 ELSE MAX(year) END AS INTEGER) AS max_year
FROM p WHERE rn > 1
