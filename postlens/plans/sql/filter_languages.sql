-- Posts in a tracked language.
WITH rposts AS (
  SELECT row_number() OVER () AS rid, p.* REPLACE (coalesce(text, '') AS text, coalesce(lang, '') AS lang,
         coalesce(screen_name, '') AS screen_name, coalesce(account_name, '') AS account_name,
         coalesce(img_url, '') AS img_url, coalesce(profile_text, '') AS profile_text,
         coalesce(profile_location, '') AS profile_location, coalesce(source, '') AS source,
         coalesce(retweet_screen_name, '') AS retweet_screen_name,
         coalesce(retweet_account_name, '') AS retweet_account_name, coalesce(retweet_img_url, '') AS retweet_img_url)
  FROM post_archive p
), rules AS (
  SELECT kind, lower(regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS v FROM track_rules
), terms AS (
  SELECT DISTINCT list_filter(string_split(v, ' '), lambda x: x <> '') AS words FROM rules WHERE kind = 'term' AND v <> ''
), users AS (
  SELECT DISTINCT TRY_CAST(v AS BIGINT) AS user_id FROM rules WHERE kind = 'user' AND TRY_CAST(v AS BIGINT) IS NOT NULL
), langs AS (
  SELECT DISTINCT v AS lang FROM rules WHERE kind = 'lang' AND v <> ''
), tok AS (
  SELECT rid, list_filter(regexp_split_to_array(lower(text), '[^\p{L}\p{Nd}#_]+'), lambda t: t <> '') AS tokens
  FROM rposts
), term_hit AS (
  SELECT DISTINCT tok.rid FROM tok, terms
  WHERE len(list_filter(terms.words, lambda w: list_contains(tok.tokens, w)
                        OR (NOT starts_with(w, '#') AND list_contains(tok.tokens, '#' || w)))) = len(terms.words)
)
SELECT id, ts, text, lang, user_id, screen_name, account_name, img_url, followers, verified, profile_text, profile_location, in_reply_to, source, has_links, links, has_hashtags, hashtags, is_retweet, retweet_id, retweet_count, retweet_followers, retweet_screen_name, retweet_account_name, retweet_img_url, ingested_at FROM rposts WHERE lower(lang) IN (SELECT lang FROM langs)
