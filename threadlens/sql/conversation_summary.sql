-- One profile row per conversation.
SELECT conversation_id, count(DISTINCT id) AS n_posts, count(DISTINCT author_id) AS n_authors,
       min(CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z') THEN TRY_CAST(replace(replace(created_at, 'T', ' '), 'Z', '') AS TIMESTAMP) END) AS first_at, max(CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z') THEN TRY_CAST(replace(replace(created_at, 'T', ' '), 'Z', '') AS TIMESTAMP) END) AS last_at,
       count(DISTINCT id) FILTER (WHERE author_id = '1287744903') AS n_brand_posts,
       count(DISTINCT id) FILTER (WHERE in_reply_to_user_id = '1287744903') AS n_replies_to_brand,
       count(DISTINCT id) FILTER (WHERE author_id = '1287744903') > 0 AS brand_involved
FROM silver_tweet WHERE conversation_id IS NOT NULL GROUP BY conversation_id
