-- Post type per post: Retweet, else Reply for a positive in_reply_to, else Original Tweet.
SELECT id, ts,
       CASE WHEN is_retweet THEN 'Retweet' WHEN in_reply_to > 0 THEN 'Reply' ELSE 'Original Tweet' END AS post_type
FROM post_archive
