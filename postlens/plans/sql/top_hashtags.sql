-- The thirty hashtags (stored spelling) with the largest summed counts.
WITH occ AS (
  SELECT id, ts, i - 1 AS pos, hashtags[i] AS hashtag
  FROM (SELECT id, ts, hashtags, generate_subscripts(hashtags, 1) AS i FROM post_archive WHERE has_hashtags)
), hc AS (
  SELECT to_timestamp(epoch_us(ts) // 60000000 * 60) AS window_start, arg_min(hashtag, (ts, id, pos)) AS hashtag, count(*) AS cnt
  FROM occ GROUP BY 1, lower(hashtag) HAVING count(*) >= 2
)
SELECT hashtag, total, CAST(rank AS INTEGER) AS rank FROM (
  SELECT hashtag, total, row_number() OVER (ORDER BY total DESC, hashtag) AS rank
  FROM (SELECT hashtag, CAST(sum(cnt) AS BIGINT) AS total FROM hc GROUP BY hashtag)
) WHERE rank <= 30
