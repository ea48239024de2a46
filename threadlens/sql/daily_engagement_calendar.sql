-- Gold on every calendar day between its first and last dated rows, gaps as zeros.
WITH p AS (SELECT *, CASE WHEN regexp_full_match(substr(created_at, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(created_at, 1, 10) AS DATE) END AS created_date FROM silver_tweet),
b AS (SELECT author_id, conversation_id FROM silver_tweet WHERE author_id = '1287744903'),
gold AS (SELECT created_date, count(DISTINCT p.id) AS n_tweets, count(DISTINCT p.conversation_id) AS n_conversation,
       CAST(count(b.conversation_id) AS BIGINT) AS brand_conversation,
       CAST(count(*) FILTER (WHERE p.in_reply_to_user_id = '1287744903') AS BIGINT) AS reply_brand
FROM p LEFT JOIN b ON b.conversation_id = p.conversation_id AND b.author_id <> p.author_id GROUP BY created_date)
SELECT CAST(d AS DATE) AS created_date, coalesce(n_tweets, 0) AS n_tweets, coalesce(n_conversation, 0) AS n_conversation,
       coalesce(brand_conversation, 0) AS brand_conversation, coalesce(reply_brand, 0) AS reply_brand, strftime(d, '%a') AS weekday
FROM (SELECT unnest(generate_series(min(created_date), max(created_date), INTERVAL 1 DAY)) AS d FROM gold) cal
LEFT JOIN gold ON gold.created_date = CAST(cal.d AS DATE)
