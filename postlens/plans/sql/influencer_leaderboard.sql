-- Nested top ten of influencers by image, account name and screen name, scored by maximum followers.
WITH src AS (SELECT *, followers AS metric FROM (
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
), frozen AS (
  SELECT screen_name, arg_min(account_name, (ts, id)) AS account_name, arg_min(img_url, (ts, id)) AS img_url,
         arg_min(followers, (ts, id)) AS followers
  FROM auth GROUP BY screen_name
), cand AS (
  SELECT to_timestamp(epoch_us(a.ts) // 60000000 * 60) AS window_start, to_timestamp(epoch_us(a.ts) // 60000000 * 60) + INTERVAL 60 SECOND AS window_end, a.ts, a.id,
         a.screen_name, f.account_name, f.img_url, f.followers
  FROM auth a JOIN frozen f USING (screen_name)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY followers DESC) AS rnk
  FROM (
    SELECT window_start, window_end, followers, arg_max(screen_name, (ts, id)) AS screen_name, arg_max(account_name, (ts, id)) AS account_name, arg_max(img_url, (ts, id)) AS img_url
    FROM cand
    GROUP BY window_start, window_end, followers
  )
)
SELECT window_start, window_end, CAST(rnk AS INTEGER) AS rank, followers, screen_name, account_name, img_url
FROM ranked WHERE rnk <= 10
)), l1 AS (
  SELECT * FROM (
    SELECT img_url, max(metric) AS s, row_number() OVER (ORDER BY max(metric) DESC, img_url) AS r
    FROM src GROUP BY img_url
  ) WHERE r <= 10
), l2 AS (
  SELECT * FROM (
    SELECT img_url, account_name, max(metric) AS s, row_number() OVER (PARTITION BY img_url ORDER BY max(metric) DESC, account_name) AS r
    FROM src WHERE (img_url) IN (SELECT img_url FROM l1) GROUP BY img_url, account_name
  ) WHERE r <= 10
), l3 AS (
  SELECT * FROM (
    SELECT img_url, account_name, screen_name, max(metric) AS s, row_number() OVER (PARTITION BY img_url, account_name ORDER BY max(metric) DESC, screen_name) AS r
    FROM src WHERE (img_url, account_name) IN (SELECT img_url, account_name FROM l2) GROUP BY img_url, account_name, screen_name
  ) WHERE r <= 10
)
SELECT img_url, account_name, screen_name, s AS followers FROM l3
