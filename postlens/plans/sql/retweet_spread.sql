-- How each retweeted post spread: retweets, accounts, their followers, and the time by which half were made.
WITH once AS (
  SELECT id, any_value(retweet_id) AS post_id, any_value(user_id) AS user_id, any_value(followers) AS followers, any_value(ts) AS ts
  FROM post_archive WHERE is_retweet GROUP BY id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY ts) AS k, count(*) OVER (PARTITION BY post_id) AS n FROM once
), accounts AS (
  SELECT post_id, count(*) AS accounts, sum(f)::BIGINT AS reach
  FROM (SELECT post_id, user_id, max(followers) AS f FROM once GROUP BY ALL) GROUP BY post_id
)
SELECT post_id, count(*) AS retweets, any_value(accounts) AS accounts, any_value(reach) AS reach, min(ts) AS first_ts,
       min(CASE WHEN k = (n + 1) // 2 THEN ts END) AS half_ts, max(ts) AS last_ts
FROM ranked JOIN accounts USING (post_id) GROUP BY post_id
