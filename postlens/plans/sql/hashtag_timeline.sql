-- One two-minute series for each of the fifteen leading hashtags.
WITH occ AS (
  SELECT id, ts, i - 1 AS pos, hashtags[i] AS hashtag
  FROM (SELECT id, ts, hashtags, generate_subscripts(hashtags, 1) AS i FROM post_archive WHERE has_hashtags)
), hc AS (
  SELECT to_timestamp(epoch_us(ts) // 60000000 * 60) AS window_start, arg_min(hashtag, (ts, id, pos)) AS hashtag, count(*) AS cnt
  FROM occ GROUP BY 1, lower(hashtag) HAVING count(*) >= 2
), leaders AS (
  SELECT hashtag FROM hc GROUP BY hashtag ORDER BY sum(cnt) DESC, hashtag LIMIT 15
)
SELECT to_timestamp(epoch_us(window_start) // 120000000 * 120) AS bucket_start, hashtag,
       CAST(sum(cnt) AS BIGINT) AS total
FROM hc WHERE hashtag IN (SELECT hashtag FROM leaders)
GROUP BY 1, 2
