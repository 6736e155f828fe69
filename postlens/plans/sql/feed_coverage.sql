-- Per minute of arrival: posts delivered for the first time, posts withheld at the rate limit, and their ratio.
WITH routed AS (
  SELECT time_bucket(INTERVAL 1 MINUTE, CAST(received_at AS TIMESTAMP)) AS w, value,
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
), firsts AS (
  SELECT min(w) AS w FROM routed WHERE kind = 'post' GROUP BY CAST(json_extract(value, '$.id') AS BIGINT)
), delivered AS (
  SELECT w, count(*) AS n FROM firsts GROUP BY w
), tracks AS (
  SELECT w, max(CASE WHEN kind = 'limit' THEN CAST(json_extract(value, '$.limit.track') AS BIGINT) END) AS track
  FROM routed WHERE kind <> 'other' GROUP BY w
), running AS (
  SELECT w, coalesce(max(track) OVER (ORDER BY w), 0) AS now,
         coalesce(max(track) OVER (ORDER BY w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM tracks
)
SELECT w::TIMESTAMPTZ AS window_start, (w + INTERVAL 1 MINUTE)::TIMESTAMPTZ AS window_end, coalesce(n, 0) AS delivered, now - before AS withheld,
       coalesce(n, 0) / nullif(coalesce(n, 0) + now - before, 0) AS coverage
FROM running LEFT JOIN delivered USING (w)
