-- Enriched posts from the raw feed: ingested columns plus post type, resolved place and gender label.
WITH posts AS (
WITH routed AS (
  SELECT seq, value,
         CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT'
                   AND coalesce(json_type(value, '$.created_at'), 'NULL') <> 'NULL'
                   AND json_type(value, '$.id') IN ('UBIGINT', 'BIGINT')
                   AND json_type(value, '$.user') = 'OBJECT' THEN 'post'
              WHEN json_valid(value) AND json_type(value) = 'OBJECT'
                   AND json_type(value, '$.limit') = 'OBJECT'
                   AND json_type(value, '$.limit.track') IN ('UBIGINT', 'BIGINT')
                   AND regexp_full_match(coalesce(json_extract_string(value, '$.limit.timestamp_ms'), ''), '[0-9]+')
                   THEN 'limit'
              ELSE 'other' END AS kind
  FROM feed_messages
), p AS (SELECT seq, value, coalesce(json_type(value, '$.retweeted_status'), 'NULL') <> 'NULL' AS rt FROM routed WHERE kind = 'post')
SELECT seq, CAST(json_extract(value, '$.id') AS BIGINT) AS id,
       timezone('UTC', try_strptime(substr(json_extract_string(value, '$.created_at'), 5), '%b %d %H:%M:%S +0000 %Y')) AS ts,
       CASE WHEN rt THEN coalesce(json_extract_string(value, '$.retweeted_status.text'), '') ELSE coalesce(json_extract_string(value, '$.text'), '') END AS text,
       coalesce(json_extract_string(value, '$.lang'), '') AS lang, coalesce(CAST(json_extract(value, '$.user.id') AS BIGINT), 0) AS user_id, coalesce(json_extract_string(value, '$.user.screen_name'), '') AS screen_name,
       coalesce(json_extract_string(value, '$.user.name'), '') AS account_name, coalesce(json_extract_string(value, '$.user.profile_image_url'), '') AS img_url,
       coalesce(CAST(json_extract(value, '$.user.followers_count') AS BIGINT), 0) AS followers,
       coalesce(CAST(json_extract(value, '$.user.verified') AS BOOLEAN), false) AS verified,
       coalesce(json_extract_string(value, '$.user.description'), '') AS profile_text, coalesce(json_extract_string(value, '$.user.location'), '') AS profile_location,
       coalesce(CAST(json_extract(value, '$.in_reply_to_status_id') AS BIGINT), -1) AS in_reply_to,
       coalesce(json_extract_string(value, '$.source'), '') AS source,
       coalesce(len(json_extract_string(value, '$.entities.urls[*].expanded_url')), 0) > 0 AS has_links,
       coalesce(json_extract_string(value, '$.entities.urls[*].expanded_url'), []) AS links,
       coalesce(len(json_extract_string(value, '$.entities.hashtags[*].text')), 0) > 0 AS has_hashtags,
       coalesce(json_extract_string(value, '$.entities.hashtags[*].text'), []) AS hashtags,
       rt AS is_retweet,
       CASE WHEN rt THEN coalesce(CAST(json_extract(value, '$.retweeted_status.id') AS BIGINT), 0) ELSE 0 END AS retweet_id,
       CASE WHEN rt THEN coalesce(CAST(json_extract(value, '$.retweeted_status.retweet_count') AS BIGINT), 0) ELSE 0 END AS retweet_count,
       CASE WHEN rt THEN coalesce(CAST(json_extract(value, '$.retweeted_status.user.followers_count') AS BIGINT), 0) ELSE 0 END AS retweet_followers,
       CASE WHEN rt THEN coalesce(json_extract_string(value, '$.retweeted_status.user.screen_name'), '') ELSE '' END AS retweet_screen_name,
       CASE WHEN rt THEN coalesce(json_extract_string(value, '$.retweeted_status.user.name'), '') ELSE '' END AS retweet_account_name,
       CASE WHEN rt THEN coalesce(json_extract_string(value, '$.retweeted_status.user.profile_image_url'), '') ELSE '' END AS retweet_img_url
FROM p
WHERE try_strptime(substr(json_extract_string(value, '$.created_at'), 5), '%b %d %H:%M:%S +0000 %Y') IS NOT NULL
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
), names AS (
  SELECT lower(entry) AS term,
         arg_max(CASE WHEN list_name = 'male_names' THEN 'Male' ELSE 'Female' END, (list_order, line_no)) AS label
  FROM lexicon_lines
  WHERE list_name IN ('male_names', 'female_names') AND trim(entry, chr(32) || chr(9) || chr(10) || chr(13)) <> ''
  GROUP BY 1
)
SELECT r.seq, r.id, r.ts, r.text, r.lang, r.user_id, r.screen_name, r.account_name, r.img_url, r.followers, r.verified, r.profile_text, r.profile_location, r.in_reply_to, r.source, r.has_links, r.links, r.has_hashtags, r.hashtags, r.is_retweet, r.retweet_id, r.retweet_count, r.retweet_followers, r.retweet_screen_name, r.retweet_account_name, r.retweet_img_url,
       CASE WHEN r.is_retweet THEN 'Retweet' WHEN r.in_reply_to > 0 THEN 'Reply' ELSE 'Original Tweet' END AS post_type,
       r.location, r.town, r.area, r.region, r.country, r.lat, r.lon, CAST(r.accuracy AS INTEGER) AS accuracy,
       r.iso_code,
       CASE WHEN split_part(lower(r.account_name), ' ', 1) = '' THEN '' ELSE coalesce(n.label, '') END AS gender
FROM resolved r LEFT JOIN names n ON n.term = split_part(lower(r.account_name), ' ', 1)
