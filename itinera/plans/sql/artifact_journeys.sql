-- Per artifact: greatest name, number of stops, first and last year.
SELECT artifact_id, max(artifact_name) AS artifact_name, CAST(COUNT(*) AS INTEGER) AS n_stops,
       CAST(MIN(CAST(year AS INTEGER)) AS INTEGER) AS first_year, CAST(MAX(CAST(year AS INTEGER)) AS INTEGER) AS last_year
FROM waypoints GROUP BY artifact_id
