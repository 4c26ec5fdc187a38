-- The newest version of each place.
SELECT place, label, lat, lon, version FROM gazetteer
QUALIFY ROW_NUMBER() OVER (PARTITION BY place ORDER BY version DESC) = 1
