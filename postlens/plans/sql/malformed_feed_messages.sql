-- Non-blank messages that are no post, limit or delete notice, and posts whose time does not parse.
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
)
SELECT seq, value FROM routed
WHERE (kind = 'other' AND regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> ''
       AND NOT (CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT'
                     THEN coalesce(json_type(value, '$.delete'), 'NULL') <> 'NULL' ELSE false END))
   OR (CASE WHEN kind = 'post' THEN try_strptime(substr(json_extract_string(value, '$.created_at'), 5), '%b %d %H:%M:%S +0000 %Y') IS NULL ELSE false END)
