-- Seven-day trailing sums of gold, one row per dated gold row.
WITH p AS (SELECT *, CASE WHEN regexp_full_match(substr(created_at, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(created_at, 1, 10) AS DATE) END AS created_date FROM silver_tweet),
b AS (SELECT author_id, conversation_id FROM silver_tweet WHERE author_id = '1287744903'),
gold AS (SELECT created_date, count(DISTINCT p.id) AS n_tweets, count(DISTINCT p.conversation_id) AS n_conversation,
       CAST(count(b.conversation_id) AS BIGINT) AS brand_conversation,
       CAST(count(*) FILTER (WHERE p.in_reply_to_user_id = '1287744903') AS BIGINT) AS reply_brand
FROM p LEFT JOIN b ON b.conversation_id = p.conversation_id AND b.author_id <> p.author_id GROUP BY created_date)
SELECT g.created_date, CAST(sum(h.n_tweets) AS BIGINT) AS tweets_7d, CAST(sum(h.brand_conversation) AS BIGINT) AS brand_conversation_7d,
       CAST(sum(h.reply_brand) AS BIGINT) AS reply_brand_7d, CAST(count(*) AS INTEGER) AS n_days_present
FROM gold g JOIN gold h ON h.created_date BETWEEN g.created_date - 6 AND g.created_date
WHERE g.created_date IS NOT NULL
GROUP BY g.created_date
