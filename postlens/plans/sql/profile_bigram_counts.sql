-- Bio phrases per one-minute window from each unverified user's latest bio, kept when seen at least twice.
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
), lex AS (
  SELECT list_name, entry FROM lexicon_lines
  WHERE regexp_replace(entry, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> ''
), stops AS (
  SELECT list(DISTINCT entry) FILTER (WHERE list_name = 'general_stop') AS general,
         list(DISTINCT entry) FILTER (WHERE list_name IN ('general_stop', 'profile_stop')) AS profile,
         list(DISTINCT entry) FILTER (WHERE list_name = 'stop_bigrams') AS bigrams
  FROM lex
), latest AS (
  SELECT to_timestamp(epoch_us(ts) // 60000000 * 60) AS window_start, user_id, arg_max(id, (ts, id)) AS id, max(ts) AS ts,
         arg_max(profile_text, (ts, id)) AS profile_text
  FROM posts WHERE NOT verified AND length(profile_text) > 1
  GROUP BY 1, 2
), ptoks AS (
  SELECT id, ts, window_start, regexp_split_to_array(regexp_replace(regexp_replace(profile_text, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[ \t\n\x0B\f\r|]+$', ''), '[ \t\n\x0B\f\r|]+') AS t FROM latest
), ppairs AS (
  SELECT id, ts, window_start, t, unnest(range(1, len(t))) AS i FROM ptoks
), pb AS (
  SELECT id, ts, window_start, CAST(i - 1 AS INTEGER) AS pos,
         regexp_replace(lower(t[i] || ' ' || t[i + 1]), ';?\.?,?$', '') AS bigram
  FROM ppairs, stops s
  WHERE NOT starts_with(t[i], '#') AND NOT starts_with(t[i + 1], '#')
    AND NOT list_contains(s.general, lower(t[i])) AND NOT list_contains(s.general, lower(t[i + 1]))
), pb_rows AS (
  SELECT pb.* FROM pb, stops s
  WHERE length(bigram) > 3 AND NOT contains(bigram, ', ') AND NOT contains(bigram, '. ')
    AND NOT list_contains(s.bigrams, bigram)
),
pbc AS (
  SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, bigram, count(*) AS cnt, min(ts) AS first_ts
  FROM pb_rows GROUP BY 1, 2, 3 HAVING count(*) >= 2
)
SELECT window_start, window_end, bigram, cnt, first_ts FROM pbc
