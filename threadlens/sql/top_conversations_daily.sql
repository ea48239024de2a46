-- Five conversations with most distinct posts per creation day.
SELECT created_date, CAST(rank AS INTEGER) AS rank, conversation_id, n_posts FROM (
  SELECT created_date, conversation_id, n_posts, row_number() OVER (PARTITION BY created_date ORDER BY n_posts DESC, conversation_id) AS rank
  FROM (SELECT CASE WHEN regexp_full_match(substr(created_at, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(created_at, 1, 10) AS DATE) END AS created_date, conversation_id, count(DISTINCT id) AS n_posts FROM silver_tweet
        WHERE conversation_id IS NOT NULL AND id IS NOT NULL AND CASE WHEN regexp_full_match(substr(created_at, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(created_at, 1, 10) AS DATE) END IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 5
