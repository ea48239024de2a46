WITH m AS (
  SELECT id, conversation_id, date_trunc('hour', try_cast(rtrim(created_at, 'Z') AS TIMESTAMP)) AS hour
  FROM silver_tweet
  WHERE regexp_matches(lower(text), '(^|[^\p{L}\p{N}_])novaloom($|[^\p{L}\p{N}_])')
    AND regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z')
), h AS (
  SELECT hour, count(DISTINCT id) AS n FROM m WHERE hour IS NOT NULL GROUP BY hour
), series AS (
  SELECT s.hour, coalesce(h.n, 0) AS n
  FROM (SELECT unnest(generate_series((SELECT min(hour) FROM h), (SELECT max(hour) FROM h), INTERVAL 1 HOUR)) AS hour) s
  LEFT JOIN h USING (hour)
), levels AS (
  SELECT hour, n, count(*) OVER w AS held, avg(n) OVER w AS mean, stddev_pop(n) OVER w AS dev
  FROM series WINDOW w AS (ORDER BY hour ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING)
), threads AS (
  SELECT hour, conversation_id, count(DISTINCT id) AS n,
         row_number() OVER (PARTITION BY hour ORDER BY count(DISTINCT id) DESC, conversation_id) AS place
  FROM m WHERE conversation_id IS NOT NULL GROUP BY hour, conversation_id
)
SELECT l.hour, l.n AS n_posts, l.mean AS expected, t.conversation_id AS top_conversation_id, coalesce(t.n, 0) AS n_top
FROM levels l LEFT JOIN threads t ON t.hour = l.hour AND t.place = 1
WHERE l.held = 168 AND l.n > l.mean + 3 * l.dev
