-- The two engagement sums over the pairwise brand join, per creation day.
WITH b AS (SELECT author_id, conversation_id FROM silver_tweet WHERE author_id = '1287744903')
SELECT CASE WHEN regexp_full_match(substr(p.created_at, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(p.created_at, 1, 10) AS DATE) END AS created_date,
       CAST(count(b.conversation_id) AS BIGINT) AS brand_conversation,
       CAST(count(*) FILTER (WHERE p.in_reply_to_user_id = '1287744903') AS BIGINT) AS reply_brand
FROM silver_tweet p LEFT JOIN b ON b.conversation_id = p.conversation_id AND b.author_id <> p.author_id
GROUP BY 1
