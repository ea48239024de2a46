-- Distinct non-NULL conversations per creation day.
SELECT CASE WHEN regexp_full_match(substr(created_at, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(created_at, 1, 10) AS DATE) END AS created_date, count(DISTINCT conversation_id) AS n_conversation FROM silver_tweet GROUP BY 1
