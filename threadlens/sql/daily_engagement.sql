-- Daily engagement of the brand: the pairwise left self-join, summed per creation day.
WITH p AS (SELECT *, CASE WHEN regexp_full_match(substr(created_at, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(created_at, 1, 10) AS DATE) END AS created_date FROM silver_tweet),
b AS (SELECT author_id, conversation_id FROM silver_tweet WHERE author_id = '1287744903')
SELECT created_date,
       count(DISTINCT p.id) AS n_tweets,
       count(DISTINCT p.conversation_id) AS n_conversation,
       CAST(count(b.conversation_id) AS BIGINT) AS brand_conversation,
       CAST(count(*) FILTER (WHERE p.in_reply_to_user_id = '1287744903') AS BIGINT) AS reply_brand,
       strftime(created_date, '%a') AS weekday
FROM p LEFT JOIN b ON b.conversation_id = p.conversation_id AND b.author_id <> p.author_id
GROUP BY created_date
