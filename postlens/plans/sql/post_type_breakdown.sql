-- Total and share per post type.
WITH ptc AS (
  SELECT to_timestamp(epoch_us(ts) // 60000000 * 60) AS window_start, CASE WHEN is_retweet THEN 'Retweet' WHEN in_reply_to > 0 THEN 'Reply'
         ELSE 'Original Tweet' END AS post_type, count(*) AS cnt
  FROM post_archive GROUP BY 1, 2
)
SELECT post_type, total, share, CAST(rank AS INTEGER) AS rank FROM (
  SELECT post_type, total, total / sum(total) OVER () AS share, row_number() OVER (ORDER BY total DESC, post_type) AS rank
  FROM (SELECT post_type, CAST(sum(cnt) AS BIGINT) AS total FROM ptc GROUP BY post_type)
) WHERE rank <= 5
