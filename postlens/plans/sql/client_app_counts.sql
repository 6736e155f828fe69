-- Posts per one-minute window and posting app, with the first post's app URL.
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
