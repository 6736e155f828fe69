-- Hashtags that stand together in two posts or more, and how much more often than by chance.
WITH tagged AS (
  SELECT id, list_distinct(list_transform(list_filter(any_value(hashtags), lambda t: t IS NOT NULL AND t <> ''), lambda t: lower(t))) AS tags
  FROM post_archive WHERE has_hashtags GROUP BY id
), each AS (SELECT id, unnest(tags) AS tag FROM tagged),
single AS (SELECT tag, count(*) AS n FROM each GROUP BY tag),
pairs AS (
  SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS posts FROM each a JOIN each b ON a.id = b.id AND a.tag < b.tag
  GROUP BY ALL HAVING count(*) >= 2
)
SELECT tag_a, tag_b, posts, a.n AS posts_a, b.n AS posts_b,
       posts * (SELECT count(DISTINCT id) FROM each)::DOUBLE / (a.n * b.n) AS lift
FROM pairs JOIN single a ON a.tag = tag_a JOIN single b ON b.tag = tag_b
