-- One row per hashtag occurrence of posts flagged as having hashtags.
WITH occ AS (
  SELECT id, ts, i - 1 AS pos, hashtags[i] AS hashtag
  FROM (SELECT id, ts, hashtags, generate_subscripts(hashtags, 1) AS i FROM post_archive WHERE has_hashtags)
)
SELECT id, ts, pos, hashtag FROM occ
