WITH r AS (
  SELECT DISTINCT author_id, date_trunc('week', try_cast(substr(created_at, 1, 10) AS DATE))::DATE AS week
  FROM silver_tweet
  WHERE in_reply_to_user_id = '1287744903' AND author_id <> '1287744903'
    AND regexp_matches(substr(created_at, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
), a AS (
  SELECT author_id, week, min(week) OVER (PARTITION BY author_id) AS cohort_week FROM r WHERE week IS NOT NULL
), grid AS (
  SELECT cohort_week, unnest(generate_series(cohort_week, (SELECT max(week) FROM a), INTERVAL 7 DAY))::DATE AS week
  FROM (SELECT DISTINCT cohort_week FROM a)
)
SELECT g.cohort_week, CAST((g.week - g.cohort_week) // 7 AS INTEGER) AS weeks_later,
       (SELECT count(DISTINCT author_id) FROM a WHERE a.cohort_week = g.cohort_week) AS n_authors,
       (SELECT count(*) FROM a WHERE a.cohort_week = g.cohort_week AND a.week = g.week) AS n_active
FROM grid g
