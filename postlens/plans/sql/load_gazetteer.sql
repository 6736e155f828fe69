-- Place table: one row per file priority and lower-cased alias, the later line winning.
WITH glines AS (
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
)
SELECT priority, alias, location, town, area, region, country, lat, lon, accuracy, iso_code FROM gaz
