-- Each author's latest post per one-minute window.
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
)
SELECT to_timestamp(epoch_us(ts) // 60000000 * 60) AS window_start, to_timestamp(epoch_us(ts) // 60000000 * 60) + INTERVAL 60 SECOND AS window_end, user_id,
       arg_max(id, (ts, id)) AS id, max(ts) AS ts, arg_max(profile_text, (ts, id)) AS profile_text
FROM posts
GROUP BY 1, 2, 3
