-- Resolved legacy facts as waypoints; ids from the source file and the name.
WITH facts AS (
  SELECT source_file, artifact_name, image_link, CAST(i - 1 AS INTEGER) AS pos, g FROM (
    SELECT source_file, artifact_name, image_link, generate_subscripts(gs, 1) AS i, unnest(gs) AS g FROM (
      SELECT source_file, artifact_name, image_link,
             regexp_extract_all(transitions, '\{(?:\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(?:\.\d+)?|[+-]?\d{4,}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d+)?Z|[^:{}]*):\s*(?:\{''lat'':[^{}]*\}|[^{}]*)\}') AS gs
      FROM legacy_prepared WHERE transitions IS NOT NULL))),
parsed AS (
  SELECT source_file, artifact_name, image_link, pos,
         regexp_extract(g, '^\{(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(?:\.\d+)?|[+-]?\d{4,}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d+)?Z|[^:{}]*):\s*(\{''lat'':[^{}]*\}|[^{}]*)\}$', 1) AS d,
         regexp_extract(g, '^\{(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(?:\.\d+)?|[+-]?\d{4,}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d+)?Z|[^:{}]*):\s*(\{''lat'':[^{}]*\}|[^{}]*)\}$', 2) AS rest
  FROM facts),
legacy AS (
  SELECT source_file, artifact_name, image_link, pos,
         regexp_replace(d, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') AS date_text,
         CASE WHEN NOT starts_with(rest, '{') THEN regexp_replace(rest, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') END AS place_text,
         CASE WHEN starts_with(rest, '{') THEN TRY_CAST(trim(regexp_extract(rest, '''lat'':\s*([^,}]+)', 1)) AS DOUBLE) END AS lat,
         CASE WHEN starts_with(rest, '{') THEN TRY_CAST(trim(regexp_extract(rest, '''lng'':\s*([^,}]+)', 1)) AS DOUBLE) END AS lon
  FROM parsed), texts AS (
  SELECT DISTINCT date_text FROM (
    SELECT date_text FROM legacy WHERE date_text IS NOT NULL
    UNION ALL SELECT inception FROM wiki_raw WHERE inception IS NOT NULL AND inception <> '')), cal AS (
  SELECT date_text, lower(regexp_replace(date_text, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g')) AS c FROM texts),
calendar AS (
  SELECT date_text, CASE
    WHEN regexp_full_match(c, '([+-]?\d{4,})-\d{2}-\d{2}(?:[t ]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?(?:z|[+-]\d{2}(?::?\d{2})?)?)?')
      THEN TRY_CAST(regexp_extract(c, '^([+-]?\d{4,})-', 1) AS INTEGER)
    WHEN regexp_full_match(c, '(?:\d{1,2}\s+)?(?:january|february|march|april|may|june|july|august|september|october|november|december)\s+(\d{4})') THEN TRY_CAST(regexp_extract(c, '(\d{4})$', 1) AS INTEGER)
    WHEN regexp_full_match(c, '\d{3,4}') THEN TRY_CAST(c AS INTEGER) END AS year_calendar
  FROM cal),
p0 AS (
  SELECT date_text, regexp_replace(regexp_replace(lower(regexp_replace(date_text, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g')), '\s+', ' ', 'g'),
                                   '^(?:(?:the|about|circa) |c\. ?)+', '') AS p FROM texts),
p1 AS (SELECT date_text, regexp_replace(regexp_replace(p, '(\d),(\d{3})(\D|$)', '\1\2\3', 'g'), '(\d),(\d{3})(\D|$)', '\1\2\3', 'g') AS p FROM p0),
words(w, n) AS (VALUES ('first', 1), ('second', 2), ('third', 3), ('fourth', 4), ('fifth', 5), ('sixth', 6), ('seventh', 7), ('eighth', 8), ('ninth', 9), ('tenth', 10), ('eleventh', 11), ('twelfth', 12), ('thirteenth', 13), ('fourteenth', 14), ('fifteenth', 15), ('sixteenth', 16), ('seventeenth', 17), ('eighteenth', 18), ('nineteenth', 19), ('twentieth', 20), ('twenty-first', 21)),
pb AS (
  SELECT date_text,
    CASE
      WHEN regexp_full_match(p, '(\d+) (?:ad|ce)') THEN [TRY_CAST(regexp_extract(p, '^(\d+)', 1) AS BIGINT), TRY_CAST(regexp_extract(p, '^(\d+)', 1) AS BIGINT)]
      WHEN regexp_full_match(p, 'ad (\d+)') THEN [TRY_CAST(regexp_extract(p, '(\d+)$', 1) AS BIGINT), TRY_CAST(regexp_extract(p, '(\d+)$', 1) AS BIGINT)]
      WHEN regexp_full_match(p, '(\d+) (?:bc|bce)') THEN [1 - TRY_CAST(regexp_extract(p, '^(\d+)', 1) AS BIGINT), 1 - TRY_CAST(regexp_extract(p, '^(\d+)', 1) AS BIGINT)]
      WHEN regexp_full_match(p, '(?:\d+(?:st|nd|rd|th)|twenty-first|seventeenth|thirteenth|fourteenth|eighteenth|nineteenth|fifteenth|sixteenth|twentieth|eleventh|seventh|twelfth|second|fourth|eighth|third|fifth|sixth|ninth|tenth|first) (?:century|millennium)(?: (?:ad|ce|bc|bce))?') THEN (
        SELECT CASE WHEN bc THEN [1 - u * k, -u * (k - 1)] ELSE [u * (k - 1) + 1, u * k] END FROM (
          SELECT COALESCE(TRY_CAST(regexp_extract(p, '^(\d+)(?:st|nd|rd|th)', 1) AS BIGINT),
                          (SELECT n FROM words WHERE w = regexp_extract(p, '^(twenty-first|seventeenth|thirteenth|fourteenth|eighteenth|nineteenth|fifteenth|sixteenth|twentieth|eleventh|seventh|twelfth|second|fourth|eighth|third|fifth|sixth|ninth|tenth|first)', 1))) AS k,
                 CASE WHEN contains(p, 'millennium') THEN 1000 ELSE 100 END AS u,
                 regexp_full_match(p, '.* (?:bc|bce)') AS bc))
      WHEN regexp_full_match(p, '(\d+) ?(?:-|to) ?(\d+)(?: (?:ad|ce|bc|bce))?') THEN (
        SELECT [least(a, b), greatest(a, b)] FROM (
          SELECT CASE WHEN bc THEN 1 - x ELSE x END AS a, CASE WHEN bc THEN 1 - y ELSE y END AS b FROM (
            SELECT TRY_CAST(regexp_extract(p, '^(\d+)', 1) AS BIGINT) AS x,
                   TRY_CAST(regexp_extract(p, '^\d+ ?(?:-|to) ?(\d+)', 1) AS BIGINT) AS y,
                   regexp_full_match(p, '.* (?:bc|bce)') AS bc)))
      WHEN regexp_full_match(p, '(\d+) years (?:ago|old)') THEN [2019 - TRY_CAST(regexp_extract(p, '^(\d+)', 1) AS BIGINT), 2019 - TRY_CAST(regexp_extract(p, '^(\d+)', 1) AS BIGINT)]
      WHEN p IN ('today', 'modern day') THEN [2019, 2019]
    END AS b
  FROM p1),
period AS (
  SELECT date_text, TRY_CAST(b[1] AS INTEGER) AS year_lo, TRY_CAST(b[2] AS INTEGER) AS year_hi FROM pb),
period_y AS (
  SELECT date_text, year_lo, year_hi,
         CASE WHEN year_lo = year_hi THEN year_lo ELSE CAST(floor((CAST(year_lo AS BIGINT) + year_hi) / 2.0) AS INTEGER) END AS year_period
  FROM period), gaz AS (SELECT * FROM gazetteer QUALIFY ROW_NUMBER() OVER (PARTITION BY place ORDER BY version DESC) = 1),
geo AS (
  SELECT l.*, COALESCE(p.year_period, c.year_calendar) AS year,
    CASE WHEN l.lat IS NOT NULL AND l.lon IS NOT NULL THEN l.lat WHEN g.lat IS NOT NULL AND g.lon IS NOT NULL THEN g.lat END AS glat,
    CASE WHEN l.lat IS NOT NULL AND l.lon IS NOT NULL THEN l.lon WHEN g.lat IS NOT NULL AND g.lon IS NOT NULL THEN g.lon END AS glon
  FROM legacy l LEFT JOIN gaz g ON regexp_replace(l.place_text, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') = g.place
  LEFT JOIN period_y p ON l.date_text = p.date_text LEFT JOIN calendar c ON l.date_text = c.date_text)
SELECT CASE source_file WHEN 'wiki_prepared.csv' THEN 'wiki:' WHEN 'museum_prepared.csv' THEN 'museum:' END || artifact_name AS artifact_id,
       artifact_name, pos AS seq, year, glat AS lat, glon AS lon, NULLIF(image_link, '') AS image_link
FROM geo WHERE year IS NOT NULL AND glat IS NOT NULL AND glon IS NOT NULL
