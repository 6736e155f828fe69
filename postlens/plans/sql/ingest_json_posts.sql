-- Post rows flattened from status messages, with sentinel defaults.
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
