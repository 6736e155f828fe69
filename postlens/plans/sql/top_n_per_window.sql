-- The ten highest distinct follower counts per one-minute window; ties go to the latest post.
WITH posts AS (
  SELECT id, ts, coalesce(text, '') AS text, coalesce(lang, '') AS lang, user_id,
         coalesce(screen_name, '') AS screen_name, coalesce(account_name, '') AS account_name,
         coalesce(img_url, '') AS img_url, followers, verified,
         coalesce(profile_text, '') AS profile_text, coalesce(profile_location, '') AS profile_location,
         in_reply_to, coalesce(source, '') AS source, has_links, links, has_hashtags, hashtags,
         is_retweet, retweet_id, retweet_count, retweet_followers,
         coalesce(retweet_screen_name, '') AS retweet_screen_name,
         coalesce(retweet_account_name, '') AS retweet_account_name,
         coalesce(retweet_img_url, '') AS retweet_img_url
  FROM post_archive
), cand AS (
  SELECT to_timestamp(epoch_us(ts) // 60000000 * 60) AS window_start, to_timestamp(epoch_us(ts) // 60000000 * 60) + INTERVAL 60 SECOND AS window_end, ts, id, screen_name, followers FROM posts
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY followers DESC) AS rnk
  FROM (
    SELECT window_start, window_end, followers, arg_max(screen_name, (ts, id)) AS screen_name
    FROM cand
    GROUP BY window_start, window_end, followers
  )
)
SELECT window_start, window_end, CAST(rnk AS INTEGER) AS rank, followers, screen_name
FROM ranked WHERE rnk <= 10
