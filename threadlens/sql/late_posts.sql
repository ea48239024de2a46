-- Posts first captured more than a day after their creation day.
SELECT id, created_date, first_process_date, CAST(first_process_date - created_date AS INTEGER) AS days_late FROM (
  SELECT id, min(CASE WHEN regexp_full_match(substr(created_at, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(created_at, 1, 10) AS DATE) END) AS created_date, min(process_date) AS first_process_date FROM silver_tweet WHERE id IS NOT NULL GROUP BY id)
WHERE created_date IS NOT NULL AND first_process_date - created_date > 1
