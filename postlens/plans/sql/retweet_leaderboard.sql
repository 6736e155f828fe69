-- Nested top twenty retweeted posts by image, account, screen name, text and link, scored by average count.
WITH src AS (SELECT *, retweet_count AS metric FROM (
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
), rt AS (
  SELECT id, ts, retweet_id AS post_id, retweet_count, retweet_screen_name AS screen_name,
         retweet_account_name AS account_name, retweet_img_url AS img_url, text,
         'https://twitter.com/' || retweet_screen_name || '/status/' || CAST(retweet_id AS VARCHAR) AS permalink
  FROM posts
  WHERE is_retweet AND ts > TIMESTAMPTZ '2026-05-21 14:00:00+00' - INTERVAL 5 DAY
), rfrozen AS (
  SELECT post_id, arg_min(retweet_count, (ts, id)) AS retweet_count, arg_min(screen_name, (ts, id)) AS screen_name,
         arg_min(account_name, (ts, id)) AS account_name, arg_min(img_url, (ts, id)) AS img_url,
         arg_min(text, (ts, id)) AS text, arg_min(permalink, (ts, id)) AS permalink
  FROM rt GROUP BY post_id
), cand AS (
  SELECT to_timestamp(epoch_us(r.ts) // 60000000 * 60) AS window_start, to_timestamp(epoch_us(r.ts) // 60000000 * 60) + INTERVAL 60 SECOND AS window_end, r.ts, r.id, r.post_id,
         f.retweet_count, f.screen_name, f.account_name, f.img_url, f.text, f.permalink
  FROM rt r JOIN rfrozen f USING (post_id)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY retweet_count DESC) AS rnk
  FROM (
    SELECT window_start, window_end, retweet_count, arg_max(post_id, (ts, id)) AS post_id, arg_max(screen_name, (ts, id)) AS screen_name, arg_max(account_name, (ts, id)) AS account_name, arg_max(img_url, (ts, id)) AS img_url, arg_max(text, (ts, id)) AS text, arg_max(permalink, (ts, id)) AS permalink
    FROM cand
    GROUP BY window_start, window_end, retweet_count
  )
)
SELECT window_start, window_end, CAST(rnk AS INTEGER) AS rank, retweet_count, post_id, screen_name, account_name,
       img_url, text, permalink
FROM ranked WHERE rnk <= 10
)), l1 AS (
  SELECT * FROM (
    SELECT img_url, avg(metric) AS s, row_number() OVER (ORDER BY avg(metric) DESC, img_url) AS r
    FROM src GROUP BY img_url
  ) WHERE r <= 20
), l2 AS (
  SELECT * FROM (
    SELECT img_url, account_name, avg(metric) AS s, row_number() OVER (PARTITION BY img_url ORDER BY avg(metric) DESC, account_name) AS r
    FROM src WHERE (img_url) IN (SELECT img_url FROM l1) GROUP BY img_url, account_name
  ) WHERE r <= 20
), l3 AS (
  SELECT * FROM (
    SELECT img_url, account_name, screen_name, avg(metric) AS s, row_number() OVER (PARTITION BY img_url, account_name ORDER BY avg(metric) DESC, screen_name) AS r
    FROM src WHERE (img_url, account_name) IN (SELECT img_url, account_name FROM l2) GROUP BY img_url, account_name, screen_name
  ) WHERE r <= 20
), l4 AS (
  SELECT * FROM (
    SELECT img_url, account_name, screen_name, text, avg(metric) AS s, row_number() OVER (PARTITION BY img_url, account_name, screen_name ORDER BY avg(metric) DESC, text) AS r
    FROM src WHERE (img_url, account_name, screen_name) IN (SELECT img_url, account_name, screen_name FROM l3) GROUP BY img_url, account_name, screen_name, text
  ) WHERE r <= 20
), l5 AS (
  SELECT * FROM (
    SELECT img_url, account_name, screen_name, text, permalink, avg(metric) AS s, row_number() OVER (PARTITION BY img_url, account_name, screen_name, text ORDER BY avg(metric) DESC, permalink) AS r
    FROM src WHERE (img_url, account_name, screen_name, text) IN (SELECT img_url, account_name, screen_name, text FROM l4) GROUP BY img_url, account_name, screen_name, text, permalink
  ) WHERE r <= 20
)
SELECT img_url, account_name, screen_name, text, permalink, s AS avg_retweet_count FROM l5
