WITH lines AS (
  SELECT extract_date, line, json_valid(line) AND json_type(CASE WHEN json_valid(line) THEN line END) = 'OBJECT' AS valid FROM page_lines
), parts AS (
  SELECT extract_date, valid, contains(line, '"50007919"') AS named,
         CASE WHEN valid THEN len(list_filter(CAST(CAST(line AS JSON)->'$.data' AS JSON[]), lambda p: p->>'author_id' = '50007919')) END AS n_posts,
         CASE WHEN valid THEN len(list_filter(CAST(CAST(line AS JSON)->'$.includes.users' AS JSON[]), lambda u: u->>'id' = '50007919')) END AS n_users
  FROM lines
)
SELECT 'pages' AS dataset, extract_date AS run_date,
       sum(CASE WHEN valid THEN coalesce(n_posts, 0) + coalesce(n_users, 0) ELSE named::INT END)::BIGINT AS n_erased,
       count(*) FILTER (WHERE valid OR NOT named) AS n_left
FROM parts GROUP BY extract_date
UNION ALL
SELECT 'posts', process_date, count(*) FILTER (WHERE author_id = '50007919'), count(*) FILTER (WHERE author_id IS DISTINCT FROM '50007919')
FROM silver_tweet GROUP BY process_date
UNION ALL
SELECT 'authors', process_date, count(*) FILTER (WHERE id = '50007919'), count(*) FILTER (WHERE id IS DISTINCT FROM '50007919')
FROM silver_user GROUP BY process_date
