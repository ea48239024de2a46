-- Distinct authors other than the brand, and those replying to it, per creation day.
SELECT CASE WHEN regexp_full_match(substr(created_at, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(created_at, 1, 10) AS DATE) END AS created_date,
       count(DISTINCT author_id) FILTER (WHERE author_id <> '1287744903') AS n_authors,
       count(DISTINCT author_id) FILTER (WHERE author_id <> '1287744903' AND in_reply_to_user_id = '1287744903') AS n_brand_repliers
FROM silver_tweet GROUP BY 1
