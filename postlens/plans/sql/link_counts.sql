-- Shared links per one-minute window by exact URL, kept when shared at least twice.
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
