-- Per UTC hour: distinct posts mentioning the keyword that arrived within 48 hours of creation.
SELECT date_trunc('hour', t) AS hour, count(DISTINCT id) AS n_posts FROM (
  SELECT id, CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z') THEN TRY_CAST(replace(replace(created_at, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS t, archived_at FROM post_archive WHERE coalesce(regexp_matches(lower(text), '(^|[^\p{L}\p{N}_])novaloom($|[^\p{L}\p{N}_])'), false))
WHERE t IS NOT NULL AND archived_at < t + INTERVAL 48 HOUR GROUP BY 1
