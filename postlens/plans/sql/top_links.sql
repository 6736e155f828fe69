-- The twenty most shared links.
WITH lnk AS (
  SELECT id, ts, i - 1 AS pos, links[i] AS link_url
  FROM (SELECT id, ts, links, generate_subscripts(links, 1) AS i FROM post_archive WHERE has_links)
), ext AS (
  SELECT * FROM lnk WHERE link_url IS NULL OR NOT contains(lower(link_url), 'pebble.example/')
), lc AS (
  SELECT to_timestamp(epoch_us(ts) // 60000000 * 60) AS window_start, link_url, count(*) AS cnt FROM ext GROUP BY 1, 2 HAVING count(*) >= 2
)
SELECT link_url, total, CAST(rank AS INTEGER) AS rank FROM (
  SELECT link_url, total, row_number() OVER (ORDER BY total DESC, link_url) AS rank
  FROM (SELECT link_url, CAST(sum(cnt) AS BIGINT) AS total FROM lc GROUP BY link_url)
) WHERE rank <= 20
