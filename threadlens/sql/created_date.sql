-- Each distinct post time text with the calendar day in its first ten characters.
SELECT created_at, CASE WHEN regexp_full_match(substr(created_at, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(created_at, 1, 10) AS DATE) END AS created_date FROM (SELECT DISTINCT created_at FROM silver_tweet)
