-- The feed's rate-limit notices: posts withheld so far, and when.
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
SELECT seq, CAST(json_extract(value, '$.limit.track') AS BIGINT) AS limited,
       make_timestamptz(CAST(json_extract_string(value, '$.limit.timestamp_ms') AS BIGINT) * 1000) AS ts
FROM routed WHERE kind = 'limit'
