-- Neighbouring raw tokens of post text in which neither is a general stop word.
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
), toks AS (
  SELECT id, regexp_split_to_array(regexp_replace(regexp_replace(text, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[ \t\n\x0B\f\r,.;]+$', ''), '[ \t\n\x0B\f\r,.;]+') AS t FROM posts
), pairs AS (
  SELECT id, t, unnest(range(1, len(t))) AS i FROM toks
)
SELECT id, CAST(i - 1 AS INTEGER) AS pos, lower(t[i] || ' ' || t[i + 1]) AS bigram
FROM pairs, stops s
WHERE NOT list_contains(s.general, lower(t[i])) AND NOT list_contains(s.general, lower(t[i + 1]))
