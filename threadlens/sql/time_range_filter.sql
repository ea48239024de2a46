-- Latest archived copies created in [2024-05-10 00:00, 2024-05-12 06:30) UTC.
WITH latest AS (SELECT DISTINCT ON (id) * FROM post_archive ORDER BY id, archived_at DESC)
SELECT id, created_at FROM latest
WHERE CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z') THEN TRY_CAST(replace(replace(created_at, 'T', ' '), 'Z', '') AS TIMESTAMP) END >= TIMESTAMP '2024-05-10 00:00:00' AND CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z') THEN TRY_CAST(replace(replace(created_at, 'T', ' '), 'Z', '') AS TIMESTAMP) END < TIMESTAMP '2024-05-12 06:30:00'
