-- Posts per one-minute window and resolved place, with the first post's place fields.
WITH posts AS (
  SELECT id, ts, coalesce(text, '') AS text, coalesce(lang, '') AS lang, user_id,
         coalesce(screen_name, '') AS screen_name, coalesce(account_name, '') AS account_name,
         coalesce(img_url, '') AS img_url, followers, verified,
         coalesce(profile_text, '') AS profile_text, coalesce(profile_location, '') AS profile_location,
         in_reply_to, coalesce(source, '') AS source, has_links, links, has_hashtags, hashtags,
         is_retweet, retweet_id, retweet_count, retweet_followers,
         coalesce(retweet_screen_name, '') AS retweet_screen_name,
         coalesce(retweet_account_name, '') AS retweet_account_name,
         coalesce(retweet_img_url, '') AS retweet_img_url
  FROM post_archive
), glines AS (
  SELECT file_rank AS priority, line_no, string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM gazetteer_lines
), galias AS (
  SELECT priority, line_no, unnest(string_split(lower(f[1]), '|')) AS alias,
         coalesce(f[2], '') AS town, coalesce(f[3], '') AS area, coalesce(f[4], '') AS region,
         coalesce(f[5], '') AS country, TRY_CAST(f[6] AS INTEGER) AS accuracy, TRY_CAST(f[7] AS DOUBLE) AS lat,
         TRY_CAST(f[8] AS DOUBLE) AS lon, coalesce(f[9], '') AS iso_code
  FROM glines
), gaz AS (
  SELECT priority, alias,
         concat_ws(', ', nullif(arg_max(town, line_no), ''), nullif(arg_max(area, line_no), ''),
                   nullif(arg_max(region, line_no), ''), nullif(arg_max(country, line_no), '')) AS location,
         arg_max(town, line_no) AS town, arg_max(area, line_no) AS area, arg_max(region, line_no) AS region,
         arg_max(country, line_no) AS country, arg_max(lat, line_no) AS lat, arg_max(lon, line_no) AS lon,
         coalesce(arg_max(accuracy, line_no), 0) AS accuracy, arg_max(iso_code, line_no) AS iso_code
  FROM galias GROUP BY priority, alias
), rposts AS (SELECT row_number() OVER () AS rid, * FROM posts), parts AS (
  SELECT p.rid, i - 1 AS pos,
         regexp_replace(string_split(lower(p.profile_location), ',')[i], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS part
  FROM (SELECT *, generate_subscripts(string_split(lower(profile_location), ','), 1) AS i FROM rposts) p
), hits AS (
  SELECT parts.rid, arg_min(g, (g.priority, parts.pos)) AS best
  FROM parts JOIN gaz g ON g.alias = parts.part
  GROUP BY parts.rid
), resolved AS (
  SELECT r.*, coalesce(h.best.location, '') AS location, coalesce(h.best.town, '') AS town,
         coalesce(h.best.area, '') AS area, coalesce(h.best.region, '') AS region,
         coalesce(h.best.country, '') AS country, h.best.lat AS lat, h.best.lon AS lon,
         coalesce(h.best.accuracy, 0) AS accuracy, coalesce(h.best.iso_code, '') AS iso_code
  FROM rposts r LEFT JOIN hits h USING (rid)
)
SELECT to_timestamp(epoch_us(ts) // 60000000 * 60) AS window_start, to_timestamp(epoch_us(ts) // 60000000 * 60) + INTERVAL 60 SECOND AS window_end, count(*) AS cnt, min(ts) AS first_ts,
       location, arg_min(town, (ts, id)) AS town, arg_min(area, (ts, id)) AS area,
       arg_min(region, (ts, id)) AS region, arg_min(country, (ts, id)) AS country,
       arg_min(lat, (ts, id)) AS lat, arg_min(lon, (ts, id)) AS lon,
       CAST(arg_min(accuracy, (ts, id)) AS INTEGER) AS accuracy, arg_min(iso_code, (ts, id)) AS iso_code
FROM resolved WHERE accuracy > 0
GROUP BY 1, 2, location
