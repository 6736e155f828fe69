-- Posts per one-minute window and post type.
SELECT to_timestamp(epoch_us(ts) // 60000000 * 60) AS window_start, to_timestamp(epoch_us(ts) // 60000000 * 60) + INTERVAL 60 SECOND AS window_end,
       CASE WHEN is_retweet THEN 'Retweet' WHEN in_reply_to > 0 THEN 'Reply' ELSE 'Original Tweet' END AS post_type,
       count(*) AS cnt, min(ts) AS first_ts
FROM post_archive
GROUP BY 1, 2, 3
