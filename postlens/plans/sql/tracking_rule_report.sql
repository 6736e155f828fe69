-- What each tracked term and account brings in, and what only it brings in.
WITH rules AS (
  SELECT kind, lower(regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS v FROM track_rules
), langs AS (
  SELECT DISTINCT v FROM rules WHERE kind = 'lang' AND v <> ''
), posts AS (
  SELECT id, any_value(user_id) AS user_id, any_value(coalesce(text, '')) AS text FROM post_archive
  WHERE lower(coalesce(lang, '')) IN (SELECT v FROM langs) OR NOT EXISTS (SELECT 1 FROM langs)
  GROUP BY id
), tok AS (
  SELECT id, user_id, list_filter(regexp_split_to_array(lower(text), '[^\p{L}\p{Nd}#_]+'), lambda t: t <> '') AS tokens FROM posts
), cleaned AS (
  SELECT DISTINCT kind, CASE kind WHEN 'term' THEN v ELSE CAST(TRY_CAST(v AS BIGINT) AS VARCHAR) END AS value,
         list_filter(string_split(v, ' '), lambda x: x <> '') AS words
  FROM rules WHERE (kind = 'term' AND v <> '') OR (kind = 'user' AND TRY_CAST(v AS BIGINT) IS NOT NULL)
), hits AS (
  SELECT DISTINCT c.kind, c.value, t.id, t.user_id FROM tok t JOIN cleaned c
    ON CASE c.kind WHEN 'user' THEN CAST(t.user_id AS VARCHAR) = c.value
       ELSE len(list_filter(c.words, lambda w: list_contains(t.tokens, w)
                            OR (NOT starts_with(w, '#') AND list_contains(t.tokens, '#' || w)))) = len(c.words) END
), counted AS (SELECT *, count(*) OVER (PARTITION BY id) AS n FROM hits)
SELECT r.kind, r.value, count(id) AS posts, count(CASE WHEN n = 1 THEN 1 END) AS only_posts, count(DISTINCT user_id) AS authors
FROM (SELECT DISTINCT kind, value FROM cleaned) r LEFT JOIN counted USING (kind, value) GROUP BY ALL
