-- The ten result tables over the whole archive, stacked as (result, window, label, count).
SELECT 'hashtags' AS result, window_start, window_end, hashtag AS label, CAST(cnt AS BIGINT) AS cnt FROM (
WITH occ AS (
  SELECT id, ts, i - 1 AS pos, hashtags[i] AS hashtag
  FROM (SELECT id, ts, hashtags, generate_subscripts(hashtags, 1) AS i FROM post_archive WHERE has_hashtags)
)
SELECT to_timestamp(epoch_us(ts) // 60000000 * 60) AS window_start, to_timestamp(epoch_us(ts) // 60000000 * 60) + INTERVAL 60 SECOND AS window_end,
       arg_min(hashtag, (ts, id, pos)) AS hashtag, count(*) AS cnt, min(ts) AS first_ts
FROM occ
GROUP BY 1, 2, lower(hashtag)
HAVING count(*) >= 2
)
UNION ALL
SELECT 'count' AS result, window_start, window_end, post_type AS label, CAST(cnt AS BIGINT) AS cnt FROM (
SELECT to_timestamp(epoch_us(ts) // 60000000 * 60) AS window_start, to_timestamp(epoch_us(ts) // 60000000 * 60) + INTERVAL 60 SECOND AS window_end,
       CASE WHEN is_retweet THEN 'Retweet' WHEN in_reply_to > 0 THEN 'Reply' ELSE 'Original Tweet' END AS post_type,
       count(*) AS cnt, min(ts) AS first_ts
FROM post_archive
GROUP BY 1, 2, 3
)
UNION ALL
SELECT 'links' AS result, window_start, window_end, link_url AS label, CAST(cnt AS BIGINT) AS cnt FROM (
WITH lnk AS (
  SELECT id, ts, i - 1 AS pos, links[i] AS link_url
  FROM (SELECT id, ts, links, generate_subscripts(links, 1) AS i FROM post_archive WHERE has_links)
), ext AS (
  SELECT * FROM lnk WHERE link_url IS NULL OR NOT contains(lower(link_url), 'pebble.example/')
)
SELECT to_timestamp(epoch_us(ts) // 60000000 * 60) AS window_start, to_timestamp(epoch_us(ts) // 60000000 * 60) + INTERVAL 60 SECOND AS window_end, link_url,
       count(*) AS cnt, min(ts) AS first_ts
FROM ext
GROUP BY 1, 2, 3
HAVING count(*) >= 2
)
UNION ALL
SELECT 'source' AS result, window_start, window_end, app AS label, CAST(cnt AS BIGINT) AS cnt FROM (
WITH apps AS (
  SELECT id, ts,
         substr(substr(source, 11 + length(split_part(substr(source, 10), '"', 1))), 1 + instr(substr(source, 11 + length(split_part(substr(source, 10), '"', 1))), '>'), length(substr(source, 11 + length(split_part(substr(source, 10), '"', 1)))) - 4 - instr(substr(source, 11 + length(split_part(substr(source, 10), '"', 1))), '>')) AS app,
         split_part(substr(source, 10), '"', 1) AS app_url
  FROM post_archive
  WHERE starts_with(source, '<a href="') AND ends_with(source, '</a>') AND split_part(substr(source, 10), '"', 1) <> '' AND instr(substr(source, 11 + length(split_part(substr(source, 10), '"', 1))), '>') BETWEEN 1 AND length(substr(source, 11 + length(split_part(substr(source, 10), '"', 1)))) - 5
    AND NOT regexp_matches(substr(substr(source, 11 + length(split_part(substr(source, 10), '"', 1))), 1 + instr(substr(source, 11 + length(split_part(substr(source, 10), '"', 1))), '>'), length(substr(source, 11 + length(split_part(substr(source, 10), '"', 1)))) - 4 - instr(substr(source, 11 + length(split_part(substr(source, 10), '"', 1))), '>')), '[\n\r\x0b\x0c\x{85}\x{2028}\x{2029}]')
)
SELECT to_timestamp(epoch_us(ts) // 60000000 * 60) AS window_start, to_timestamp(epoch_us(ts) // 60000000 * 60) + INTERVAL 60 SECOND AS window_end, app,
       arg_min(app_url, (ts, id)) AS app_url, count(*) AS cnt, min(ts) AS first_ts
FROM apps
GROUP BY 1, 2, 3
)
UNION ALL
SELECT 'gender' AS result, window_start, window_end, gender AS label, CAST(cnt AS BIGINT) AS cnt FROM (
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
)
SELECT to_timestamp(epoch_us(ts) // 60000000 * 60) AS window_start, to_timestamp(epoch_us(ts) // 60000000 * 60) + INTERVAL 60 SECOND AS window_end, gender, count(*) AS cnt, min(ts) AS first_ts
FROM labelled WHERE gender <> ''
GROUP BY 1, 2, 3
)
UNION ALL
SELECT 'geo' AS result, window_start, window_end, location AS label, CAST(cnt AS BIGINT) AS cnt FROM (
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
), glines AS (
  SELECT file_rank AS priority, line_no, string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM gazetteer_lines
), galias AS (
  SELECT priority, line_no, unnest(string_split(lower(f[1]), '|')) AS alias,
         coalesce(f[2], '') AS town, coalesce(f[3], '') AS area, coalesce(f[4], '') AS region,
         coalesce(f[5], '') AS country, TRY_CAST(f[6] AS INTEGER) AS accuracy, TRY_CAST(f[7] AS DOUBLE) AS lat,
         TRY_CAST(f[8] AS DOUBLE) AS lon, coalesce(f[9], '') AS iso_code
  FROM glines
), gaz AS (
  SELECT priority, alias,
         concat_ws(', ', nullif(arg_max(town, line_no), ''), nullif(arg_max(area, line_no), ''),
                   nullif(arg_max(region, line_no), ''), nullif(arg_max(country, line_no), '')) AS location,
         arg_max(town, line_no) AS town, arg_max(area, line_no) AS area, arg_max(region, line_no) AS region,
         arg_max(country, line_no) AS country, arg_max(lat, line_no) AS lat, arg_max(lon, line_no) AS lon,
         coalesce(arg_max(accuracy, line_no), 0) AS accuracy, arg_max(iso_code, line_no) AS iso_code
  FROM galias GROUP BY priority, alias
), rposts AS (SELECT row_number() OVER () AS rid, * FROM posts), parts AS (
  SELECT p.rid, i - 1 AS pos,
         regexp_replace(string_split(lower(p.profile_location), ',')[i], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS part
  FROM (SELECT *, generate_subscripts(string_split(lower(profile_location), ','), 1) AS i FROM rposts) p
), hits AS (
  SELECT parts.rid, arg_min(g, (g.priority, parts.pos)) AS best
  FROM parts JOIN gaz g ON g.alias = parts.part
  GROUP BY parts.rid
), resolved AS (
  SELECT r.*, coalesce(h.best.location, '') AS location, coalesce(h.best.town, '') AS town,
         coalesce(h.best.area, '') AS area, coalesce(h.best.region, '') AS region,
         coalesce(h.best.country, '') AS country, h.best.lat AS lat, h.best.lon AS lon,
         coalesce(h.best.accuracy, 0) AS accuracy, coalesce(h.best.iso_code, '') AS iso_code
  FROM rposts r LEFT JOIN hits h USING (rid)
)
SELECT to_timestamp(epoch_us(ts) // 60000000 * 60) AS window_start, to_timestamp(epoch_us(ts) // 60000000 * 60) + INTERVAL 60 SECOND AS window_end, count(*) AS cnt, min(ts) AS first_ts,
       location, arg_min(town, (ts, id)) AS town, arg_min(area, (ts, id)) AS area,
       arg_min(region, (ts, id)) AS region, arg_min(country, (ts, id)) AS country,
       arg_min(lat, (ts, id)) AS lat, arg_min(lon, (ts, id)) AS lon,
       CAST(arg_min(accuracy, (ts, id)) AS INTEGER) AS accuracy, arg_min(iso_code, (ts, id)) AS iso_code
FROM resolved WHERE accuracy > 0
GROUP BY 1, 2, location
)
UNION ALL
SELECT 'profile-topics' AS result, window_start, window_end, word AS label, CAST(cnt AS BIGINT) AS cnt FROM (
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
), eligible AS (SELECT * FROM posts WHERE NOT verified AND profile_text <> ''), cw AS (
  SELECT p.id, p.ts, list_filter(list_filter(list_transform(list_filter(regexp_split_to_array(regexp_replace(regexp_replace(p.profile_text, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[ \t\n\x0B\f\r,.;]+$', ''), '[ \t\n\x0B\f\r,.;]+'), lambda t: NOT regexp_matches(t, '^(@|RT|http)')),
                                lambda t: regexp_replace(lower(t), '[^a-z0-9#-]', '', 'g')),
                 lambda t: t <> ''),
                                 lambda w: NOT list_contains(s.profile, w)) AS words
  FROM eligible p, stops s
), cw_rows AS (
  SELECT id, ts, CAST(i - 1 AS INTEGER) AS pos, words[i] AS word
  FROM (SELECT id, ts, words, generate_subscripts(words, 1) AS i FROM cw)
),
ptc AS (
  SELECT to_timestamp(epoch_us(ts) // 60000000 * 60) AS window_start, to_timestamp(epoch_us(ts) // 60000000 * 60) + INTERVAL 60 SECOND AS window_end, word, starts_with(word, '#') AS is_hashtag,
         count(*) AS cnt, min(ts) AS first_ts
  FROM cw_rows GROUP BY 1, 2, 3 HAVING count(*) >= 2
)
SELECT window_start, window_end, word, is_hashtag, cnt, first_ts FROM ptc
)
UNION ALL
SELECT 'profile-bigrams' AS result, window_start, window_end, bigram AS label, CAST(cnt AS BIGINT) AS cnt FROM (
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
)
UNION ALL
SELECT 'influencers' AS result, window_start, window_end, screen_name AS label, CAST(followers AS BIGINT) AS cnt FROM (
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
)
UNION ALL
SELECT 'retweets' AS result, window_start, window_end, CAST(post_id AS VARCHAR) AS label, CAST(retweet_count AS BIGINT) AS cnt FROM (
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
)
