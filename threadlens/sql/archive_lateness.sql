-- Per creation day: archived posts, those arriving 24 hours late or more, the worst lateness in hours.
WITH r AS (
  SELECT id, archived_at, CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z') THEN TRY_CAST(replace(replace(created_at, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS t
  FROM post_archive
), p AS (
  SELECT id, min(archived_at) AS first_at, arg_min(t, archived_at) FILTER (WHERE t IS NOT NULL) AS t FROM r GROUP BY id
)
SELECT CAST(t AS DATE) AS created_date, count(*) AS n_posts,
       count(*) FILTER (WHERE epoch(first_at) - epoch(t) >= 86400) AS n_late,
       CAST(max(floor((epoch(first_at) - epoch(t)) / 3600)) AS BIGINT) AS max_late_hours
FROM p WHERE t IS NOT NULL GROUP BY 1
