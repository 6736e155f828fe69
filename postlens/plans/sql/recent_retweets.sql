-- Retweets in the five days before 2026-05-21 14:00 UTC, as the original post with a permalink.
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
SELECT id, ts, retweet_id AS post_id, retweet_count, retweet_screen_name AS screen_name,
       retweet_account_name AS account_name, retweet_img_url AS img_url, text,
       'https://twitter.com/' || retweet_screen_name || '/status/' || CAST(retweet_id AS VARCHAR) AS permalink
FROM posts
WHERE is_retweet AND ts > TIMESTAMPTZ '2026-05-21 14:00:00+00' - INTERVAL 5 DAY
