-- Daily engagement of every tracked account: the pairwise join per account.
WITH p AS (SELECT *, CASE WHEN regexp_full_match(substr(created_at, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(created_at, 1, 10) AS DATE) END AS created_date FROM silver_tweet),
acc AS (SELECT account_id, CAST(account_id AS VARCHAR) AS a FROM tracked_accounts),
day AS (SELECT created_date, count(DISTINCT id) AS n_tweets, count(DISTINCT conversation_id) AS n_conversation FROM p GROUP BY 1),
b AS (SELECT acc.account_id, acc.a, s.conversation_id FROM silver_tweet s JOIN acc ON s.author_id = acc.a),
j AS (SELECT acc.account_id, p.created_date, b.conversation_id AS bc, p.in_reply_to_user_id = acc.a AS is_reply
      FROM p CROSS JOIN acc LEFT JOIN b ON b.account_id = acc.account_id AND b.conversation_id = p.conversation_id AND b.a <> p.author_id),
s AS (SELECT account_id, created_date, CAST(count(bc) AS BIGINT) AS brand_conversation, CAST(count(*) FILTER (WHERE is_reply) AS BIGINT) AS reply_brand FROM j GROUP BY 1, 2)
SELECT s.account_id, s.created_date, d.n_tweets, d.n_conversation, s.brand_conversation, s.reply_brand, strftime(s.created_date, '%a') AS weekday
FROM s JOIN day d ON d.created_date IS NOT DISTINCT FROM s.created_date
