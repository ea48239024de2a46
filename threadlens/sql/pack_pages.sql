-- Pages of ten posts per run date and hourly slice, newest first, with their authors found in the archive.
WITH latest AS (SELECT DISTINCT ON (id) * FROM post_archive ORDER BY id, archived_at DESC),
t AS (SELECT id, author_id, CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z') THEN TRY_CAST(replace(replace(created_at, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS t FROM latest),
r AS (SELECT id, author_id, t, CAST(t + INTERVAL 2 HOUR AS DATE) + k AS d FROM t, (SELECT unnest([0, 1]) AS k) WHERE t IS NOT NULL),
s AS (SELECT *, CAST(floor((epoch(t) - epoch(CAST(d - 2 AS TIMESTAMP) + INTERVAL 22 HOUR)) / 3600) AS INTEGER) AS slice FROM r),
n AS (SELECT *, row_number() OVER (PARTITION BY d, slice ORDER BY t DESC, id DESC) AS rn FROM s),
known AS (SELECT DISTINCT id AS aid FROM author_archive)
SELECT d AS extract_date, slice, CAST((rn - 1) // 10 + 1 AS INTEGER) AS page_no, CAST(count(*) AS INTEGER) AS n_posts,
       arg_min(n.id, rn) AS newest_id, arg_max(n.id, rn) AS oldest_id,
       CAST(count(DISTINCT author_id) FILTER (WHERE author_id IN (SELECT aid FROM known)) AS INTEGER) AS n_users
FROM n GROUP BY 1, 2, 3
