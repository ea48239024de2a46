-- Engagement counting posts: each id's latest copy, brand conversations once per post.
WITH mx AS (SELECT id, max(process_date) AS pd FROM silver_tweet WHERE id IS NOT NULL GROUP BY id),
post AS (SELECT s.id, max(author_id) AS author_id, max(conversation_id) AS conversation_id, max(created_at) AS created_at, max(in_reply_to_user_id) AS in_reply_to_user_id
         FROM silver_tweet s JOIN mx ON mx.id = s.id AND mx.pd = s.process_date GROUP BY s.id),
bc AS (SELECT DISTINCT conversation_id FROM post WHERE author_id = '1287744903' AND conversation_id IS NOT NULL)
SELECT CASE WHEN regexp_full_match(substr(created_at, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(created_at, 1, 10) AS DATE) END AS created_date, count(*) AS n_posts, count(DISTINCT post.conversation_id) AS n_conversation,
       count(*) FILTER (WHERE author_id IS NOT NULL AND author_id <> '1287744903' AND bc.conversation_id IS NOT NULL) AS brand_conversation_posts,
       count(*) FILTER (WHERE in_reply_to_user_id = '1287744903') AS reply_brand_posts,
       strftime(CASE WHEN regexp_full_match(substr(created_at, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(created_at, 1, 10) AS DATE) END, '%a') AS weekday
FROM post LEFT JOIN bc ON bc.conversation_id = post.conversation_id
GROUP BY 1, 6
