-- Rows per creation day, duplicates included.
SELECT CASE WHEN regexp_full_match(substr(created_at, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(created_at, 1, 10) AS DATE) END AS created_date, count(*) AS n_rows FROM silver_tweet GROUP BY 1
