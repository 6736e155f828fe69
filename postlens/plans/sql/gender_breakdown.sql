-- Total and share per gender label.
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
), names AS (
  SELECT lower(entry) AS term,
         arg_max(CASE WHEN list_name = 'male_names' THEN 'Male' ELSE 'Female' END, (list_order, line_no)) AS label
  FROM lexicon_lines
  WHERE list_name IN ('male_names', 'female_names') AND trim(entry, chr(32) || chr(9) || chr(10) || chr(13)) <> ''
  GROUP BY 1
), labelled AS (
  SELECT p.id, p.ts,
         CASE WHEN split_part(lower(p.account_name), ' ', 1) = '' THEN '' ELSE coalesce(n.label, '') END AS gender
  FROM posts p LEFT JOIN names n ON n.term = split_part(lower(p.account_name), ' ', 1)
), gc AS (
  SELECT to_timestamp(epoch_us(ts) // 60000000 * 60) AS window_start, gender, count(*) AS cnt FROM labelled WHERE gender <> '' GROUP BY 1, 2
)
SELECT gender, total, share, CAST(rank AS INTEGER) AS rank FROM (
  SELECT gender, total, total / sum(total) OVER () AS share, row_number() OVER (ORDER BY total DESC, gender) AS rank
  FROM (SELECT gender, CAST(sum(cnt) AS BIGINT) AS total FROM gc GROUP BY gender)
) WHERE rank <= 5
