WITH known AS (
  SELECT place, lat, lon FROM gazetteer
  QUALIFY row_number() OVER (PARTITION BY place ORDER BY version DESC) = 1),
claims AS (SELECT DISTINCT 'wiki:' || title AS artifact_id, discovery, location FROM wiki_raw),
placed AS (
  SELECT artifact_id, discovery, location, f.lat AS found_lat, f.lon AS found_lon, k.lat AS kept_lat, k.lon AS kept_lon
  FROM claims JOIN known f ON f.place = trim(discovery) JOIN known k ON k.place = trim(location)
  WHERE f.lat IS NOT NULL AND f.lon IS NOT NULL AND k.lat IS NOT NULL AND k.lon IS NOT NULL
    AND (f.lat <> k.lat OR f.lon <> k.lon))
SELECT *, 2 * 6371 * asin(least(1, sqrt(sin(radians(found_lat - kept_lat) / 2) ** 2
         + cos(radians(found_lat)) * cos(radians(kept_lat)) * sin(radians(found_lon - kept_lon) / 2) ** 2)))
FROM placed
