-- Posts per two-minute bucket (by window start) and per minute, without the last bucket.
WITH ptc AS (
  SELECT to_timestamp(epoch_us(ts) // 60000000 * 60) AS window_start, CASE WHEN is_retweet THEN 'Retweet' WHEN in_reply_to > 0 THEN 'Reply'
         ELSE 'Original Tweet' END AS post_type, count(*) AS cnt
  FROM post_archive GROUP BY 1, 2
), b AS (
  SELECT to_timestamp(epoch_us(window_start) // 120000000 * 120) AS bucket_start, CAST(sum(cnt) AS BIGINT) AS total
  FROM ptc GROUP BY 1
)
SELECT bucket_start, bucket_start + INTERVAL 120 SECOND AS bucket_end, total, total / 2.0 AS per_minute
FROM b WHERE bucket_start < (SELECT max(bucket_start) FROM b)
