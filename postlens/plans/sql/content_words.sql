-- Cleaned bio words of each post minus the profile stop list, positioned after removal.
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
), cw AS (
  SELECT p.id, p.ts, list_filter(list_filter(list_transform(list_filter(regexp_split_to_array(regexp_replace(regexp_replace(p.profile_text, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[ \t\n\x0B\f\r,.;]+$', ''), '[ \t\n\x0B\f\r,.;]+'), lambda t: NOT regexp_matches(t, '^(@|RT|http)')),
                                lambda t: regexp_replace(lower(t), '[^a-z0-9#-]', '', 'g')),
                 lambda t: t <> ''),
                                 lambda w: NOT list_contains(s.profile, w)) AS words
  FROM posts p, stops s
), cw_rows AS (
  SELECT id, ts, CAST(i - 1 AS INTEGER) AS pos, words[i] AS word
  FROM (SELECT id, ts, words, generate_subscripts(words, 1) AS i FROM cw)
)
SELECT id, pos, word FROM cw_rows
