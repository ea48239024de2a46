-- Per creation day and author: distinct posts, conversations and replies to the brand.
SELECT CASE WHEN regexp_full_match(substr(created_at, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(created_at, 1, 10) AS DATE) END AS created_date, author_id, count(DISTINCT id) AS n_posts, count(DISTINCT conversation_id) AS n_conversations,
       count(DISTINCT id) FILTER (WHERE in_reply_to_user_id = '1287744903') AS n_replies_to_brand
FROM silver_tweet WHERE author_id IS NOT NULL AND CASE WHEN regexp_full_match(substr(created_at, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(created_at, 1, 10) AS DATE) END IS NOT NULL GROUP BY 1, 2
