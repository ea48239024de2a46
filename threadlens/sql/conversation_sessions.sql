-- Posts of a conversation with at most six hours from one to the next.
WITH r AS (
  SELECT conversation_id, id, author_id, CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z') THEN TRY_CAST(replace(replace(created_at, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS t
  FROM silver_tweet WHERE conversation_id IS NOT NULL
), p AS (
  SELECT conversation_id, id, min(t) AS t FROM r GROUP BY ALL HAVING min(t) IS NOT NULL
), s AS (
  SELECT *, coalesce(t > lag(t) OVER w + INTERVAL 6 HOUR, true) AS starts FROM p WINDOW w AS (PARTITION BY conversation_id ORDER BY t, id)
), n AS (
  SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY conversation_id ORDER BY t, id ROWS UNBOUNDED PRECEDING) AS session FROM s
)
SELECT conversation_id, min(n.t) AS session_start, max(n.t) AS session_end, count(DISTINCT id) AS n_posts, count(DISTINCT author_id) AS n_authors
FROM n JOIN r USING (conversation_id, id) GROUP BY conversation_id, session
