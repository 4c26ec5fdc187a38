-- Keyword and alias mentions per sentence, with the first occurrence in the lower-cased sentence.
WITH r AS (
  SELECT 'wiki:' || title AS artifact_id, title AS name, text FROM wiki_raw
  UNION ALL
  SELECT 'museum:' || CASE WHEN artifact_link <> '' AND NOT starts_with(artifact_link, 'http')
         THEN 'https://collections.example.org' || artifact_link ELSE artifact_link END, artifact_name, text FROM museum_raw),
d AS (SELECT artifact_id,
             replace(replace(regexp_replace(split_part(max(text), 'Bibliography', 1),
                     '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g'), chr(10), '. '), chr(9), '') AS text,
             lower(regexp_replace(regexp_replace(max(name), ' \([^()]*\)$', ''),
                   '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g')) AS alias
      FROM r GROUP BY artifact_id),
p AS (SELECT artifact_id, alias, string_split(text, '.') AS parts FROM d WHERE text IS NOT NULL),
e AS (SELECT artifact_id, alias, generate_subscripts(parts, 1) AS i, unnest(parts) AS piece, len(parts) AS n FROM p),
s AS (SELECT artifact_id, alias, CAST(i - 1 AS INTEGER) AS sent_no, lower(piece || '.') AS low FROM e WHERE i < n),
k AS (SELECT * FROM (VALUES (0, 'statue'), (1, 'tool'), (2, 'portrait'), (3, 'peisage'), (4, 'treasure'),
        (5, 'blade'), (6, 'painting'), (7, 'axe'), (8, 'jewelry'), (9, 'fresco'), (10, 'arrow'), (11, 'the work')) t(keyword_no, keyword)),
m AS (SELECT artifact_id, sent_no, keyword_no, keyword, low FROM s CROSS JOIN k
      UNION ALL
      SELECT artifact_id, sent_no, 12, alias, low FROM s WHERE alias IS NOT NULL AND alias <> '')
SELECT artifact_id, sent_no, CAST(keyword_no AS INTEGER) AS keyword_no, keyword,
       CAST(instr(low, keyword) - 1 AS INTEGER) AS anchor_start,
       CAST(instr(low, keyword) - 1 + length(keyword) AS INTEGER) AS anchor_end
FROM m WHERE instr(low, keyword) > 0
