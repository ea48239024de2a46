-- Per creation day: the brand's own posts, replies to others, conversations and accounts replied to.
SELECT CASE WHEN regexp_full_match(substr(created_at, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(created_at, 1, 10) AS DATE) END AS created_date, count(DISTINCT id) AS n_posts,
       count(DISTINCT id) FILTER (WHERE in_reply_to_user_id IS NOT NULL AND in_reply_to_user_id <> '1287744903') AS n_replies,
       count(DISTINCT conversation_id) AS n_conversations,
       count(DISTINCT in_reply_to_user_id) FILTER (WHERE in_reply_to_user_id <> '1287744903') AS n_accounts_replied
FROM silver_tweet WHERE author_id = '1287744903' GROUP BY 1
