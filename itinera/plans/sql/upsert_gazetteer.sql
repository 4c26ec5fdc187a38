-- Gazetteer rows plus new versions for changed or new successful geocoder answers.
WITH a AS (
  SELECT regexp_replace(address, '^\s+|\s+$', '', 'g') AS place, lat AS a_lat, lon AS a_lon
  FROM geocode_log WHERE status = 'OK' AND lat IS NOT NULL AND lon IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY regexp_replace(address, '^\s+|\s+$', '', 'g')
                             ORDER BY looked_up_at DESC, lookup_id DESC) = 1),
l AS (SELECT * FROM gazetteer QUALIFY ROW_NUMBER() OVER (PARTITION BY place ORDER BY version DESC) = 1)
SELECT place, label, lat, lon, version FROM gazetteer
UNION ALL
SELECT a.place, l.label, a.a_lat, a.a_lon, COALESCE(l.version + 1, 1)
FROM a LEFT JOIN l ON a.place = l.place
WHERE l.place IS NULL OR l.lat IS DISTINCT FROM a.a_lat OR l.lon IS DISTINCT FROM a.a_lon
