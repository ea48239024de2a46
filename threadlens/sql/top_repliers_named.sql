-- Top repliers with their latest handle and name from the silver author table.
WITH top AS (SELECT CAST(row_number() OVER (ORDER BY n_replies DESC, author_id) AS INTEGER) AS rank, author_id, n_replies, n_days FROM (
  SELECT author_id, count(DISTINCT id) AS n_replies, count(DISTINCT CASE WHEN regexp_full_match(substr(created_at, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(created_at, 1, 10) AS DATE) END) AS n_days FROM silver_tweet
  WHERE in_reply_to_user_id = '1287744903' AND id IS NOT NULL AND author_id IS NOT NULL AND author_id <> '1287744903' GROUP BY 1)
ORDER BY n_replies DESC, author_id LIMIT 20),
mx AS (SELECT id, max(process_date) AS pd, FROM silver_user GROUP BY id),
latest AS (SELECT u.id, max(username) AS username, max(name) AS name FROM silver_user u JOIN mx ON mx.id = u.id AND mx.pd = u.process_date GROUP BY u.id)
SELECT top.rank, top.author_id, latest.username, latest.name, top.n_replies FROM top LEFT JOIN latest ON latest.id = top.author_id
