-- Top ten authors per one-minute window by each author's latest values in the window.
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
), auth AS (
  SELECT id, ts,
         CASE WHEN is_retweet THEN retweet_screen_name ELSE screen_name END AS screen_name,
         CASE WHEN is_retweet THEN retweet_account_name ELSE account_name END AS account_name,
         CASE WHEN is_retweet THEN retweet_img_url ELSE img_url END AS img_url,
         CASE WHEN is_retweet THEN retweet_followers ELSE followers END AS followers
  FROM posts
), latest AS (
  SELECT to_timestamp(epoch_us(ts) // 60000000 * 60) AS window_start, to_timestamp(epoch_us(ts) // 60000000 * 60) + INTERVAL 60 SECOND AS window_end, screen_name,
         arg_max(account_name, (ts, id)) AS account_name, arg_max(img_url, (ts, id)) AS img_url,
         arg_max(followers, (ts, id)) AS followers, max(ts) AS ts, arg_max(id, (ts, id)) AS id
  FROM auth GROUP BY 1, 2, 3
), cand AS (SELECT * FROM latest), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY followers DESC) AS rnk
  FROM (
    SELECT window_start, window_end, followers, arg_max(screen_name, (ts, id)) AS screen_name, arg_max(account_name, (ts, id)) AS account_name, arg_max(img_url, (ts, id)) AS img_url
    FROM cand
    GROUP BY window_start, window_end, followers
  )
)
SELECT window_start, window_end, CAST(rnk AS INTEGER) AS rank, followers, screen_name, account_name, img_url
FROM ranked WHERE rnk <= 10
