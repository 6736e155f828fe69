-- Word and name table: stop lists as written, first names lower-cased and labelled.
WITH lex AS (
  SELECT list_name, entry FROM lexicon_lines
  WHERE regexp_replace(entry, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> ''
), stops AS (
  SELECT list(DISTINCT entry) FILTER (WHERE list_name = 'general_stop') AS general,
         list(DISTINCT entry) FILTER (WHERE list_name IN ('general_stop', 'profile_stop')) AS profile,
         list(DISTINCT entry) FILTER (WHERE list_name = 'stop_bigrams') AS bigrams
  FROM lex
)
SELECT DISTINCT 'general' AS lexicon, entry AS term, '' AS label FROM lex WHERE list_name = 'general_stop'
UNION ALL
SELECT DISTINCT 'profile', entry, '' FROM lex WHERE list_name IN ('general_stop', 'profile_stop')
UNION ALL
SELECT DISTINCT 'bigram', entry, '' FROM lex WHERE list_name = 'stop_bigrams'
UNION ALL
SELECT 'name', lower(entry),
       arg_max(CASE WHEN list_name = 'male_names' THEN 'Male' ELSE 'Female' END, (list_order, line_no))
FROM lexicon_lines l WHERE list_name IN ('male_names', 'female_names')
  AND regexp_replace(entry, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> ''
GROUP BY lower(entry)
