-- Posts per one-minute window and language ('' for null).
SELECT to_timestamp(epoch_us(ts) // 60000000 * 60) AS window_start, to_timestamp(epoch_us(ts) // 60000000 * 60) + INTERVAL 60 SECOND AS window_end,
       coalesce(lang, '') AS key, count(*) AS cnt, min(ts) AS first_ts
FROM post_archive
GROUP BY 1, 2, 3
