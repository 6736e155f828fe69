-- Hashtag occurrences per one-minute window, ignoring case, kept when seen at least twice.
WITH occ AS (
  SELECT id, ts, i - 1 AS pos, hashtags[i] AS hashtag
  FROM (SELECT id, ts, hashtags, generate_subscripts(hashtags, 1) AS i FROM post_archive WHERE has_hashtags)
)
SELECT to_timestamp(epoch_us(ts) // 60000000 * 60) AS window_start, to_timestamp(epoch_us(ts) // 60000000 * 60) + INTERVAL 60 SECOND AS window_end,
       arg_min(hashtag, (ts, id, pos)) AS hashtag, count(*) AS cnt, min(ts) AS first_ts
FROM occ
GROUP BY 1, 2, lower(hashtag)
HAVING count(*) >= 2
