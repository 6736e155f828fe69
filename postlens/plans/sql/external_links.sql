-- One row per shared link, without links back to the feed's own status pages.
WITH lnk AS (
  SELECT id, ts, i - 1 AS pos, links[i] AS link_url
  FROM (SELECT id, ts, links, generate_subscripts(links, 1) AS i FROM post_archive WHERE has_links)
), ext AS (
  SELECT * FROM lnk WHERE link_url IS NULL OR NOT contains(lower(link_url), 'pebble.example/')
)
SELECT id, ts, pos, link_url FROM ext
