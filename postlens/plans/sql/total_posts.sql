-- Total posts over all windows.
WITH ptc AS (
  SELECT to_timestamp(epoch_us(ts) // 60000000 * 60) AS window_start, CASE WHEN is_retweet THEN 'Retweet' WHEN in_reply_to > 0 THEN 'Reply'
         ELSE 'Original Tweet' END AS post_type, count(*) AS cnt
  FROM post_archive GROUP BY 1, 2
)
SELECT CAST(coalesce(sum(cnt), 0) AS BIGINT) AS total FROM ptc
