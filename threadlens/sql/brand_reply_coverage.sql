-- Per day of the reply: replies to the brand, those answered within 24 hours, median response time.
WITH p AS (SELECT DISTINCT id, conversation_id, author_id, in_reply_to_user_id, CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z') THEN TRY_CAST(replace(replace(created_at, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS t FROM silver_tweet),
r AS (SELECT DISTINCT ON (id) id, conversation_id, t FROM p
      WHERE in_reply_to_user_id = '1287744903' AND author_id IS NOT NULL AND author_id <> '1287744903' AND conversation_id IS NOT NULL AND t IS NOT NULL
      ORDER BY id, t, conversation_id),
b AS (SELECT DISTINCT id, conversation_id, t FROM p WHERE author_id = '1287744903' AND conversation_id IS NOT NULL AND t IS NOT NULL AND id IS NOT NULL),
m AS (SELECT r.id, r.conversation_id, r.t AS reply_at, b.id AS brand_post_id, b.t AS bt,
             row_number() OVER (PARTITION BY r.id ORDER BY b.t, CAST(b.id AS HUGEINT)) AS k
      FROM r LEFT JOIN b ON b.conversation_id = r.conversation_id AND b.t >= r.t)
, t AS (SELECT id, conversation_id, reply_at, brand_post_id, CAST(floor(epoch(bt) - epoch(reply_at)) AS BIGINT) AS s FROM m WHERE k = 1)
SELECT CAST(reply_at AS DATE) AS created_date, count(*) AS n_replies, count(*) FILTER (WHERE s <= 86400) AS n_answered,
       quantile_disc(s, 0.5) FILTER (WHERE s <= 86400) AS median_response_seconds
FROM t GROUP BY 1
