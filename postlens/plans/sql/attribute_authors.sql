-- Each post credited to the original author (retweets) or its poster.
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
SELECT id, ts,
       CASE WHEN is_retweet THEN retweet_screen_name ELSE screen_name END AS screen_name,
       CASE WHEN is_retweet THEN retweet_account_name ELSE account_name END AS account_name,
       CASE WHEN is_retweet THEN retweet_img_url ELSE img_url END AS img_url,
       CASE WHEN is_retweet THEN retweet_followers ELSE followers END AS followers
FROM posts
