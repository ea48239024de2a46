-- Distinct authors other than the brand, and those replying to it, over the 7 and 28 days up to each day.
WITH a AS (
  SELECT author_id, in_reply_to_user_id = '1287744903' AS replied, CASE WHEN regexp_matches(substr(created_at, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_cast(substr(created_at, 1, 10) AS DATE) END AS day
  FROM silver_tweet WHERE author_id <> '1287744903'
), d AS (SELECT DISTINCT day FROM a WHERE day IS NOT NULL)
SELECT d.day AS created_date,
       count(DISTINCT author_id) FILTER (WHERE a.day > d.day - 7) AS n_authors_7d,
       count(DISTINCT author_id) AS n_authors_28d,
       count(DISTINCT author_id) FILTER (WHERE replied AND a.day > d.day - 7) AS n_repliers_7d,
       count(DISTINCT author_id) FILTER (WHERE replied) AS n_repliers_28d
FROM d JOIN (SELECT DISTINCT * FROM a) a ON a.day <= d.day AND a.day > d.day - 28 GROUP BY 1
