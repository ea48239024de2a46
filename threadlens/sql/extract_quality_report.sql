-- Per extract date: files, lines, corrupt lines, empty pages, posts and missing fields.
WITH l AS (SELECT *, CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS ok FROM page_lines),
v AS (SELECT * FROM l WHERE ok),
e AS (SELECT extract_date, file_name, line_no, unnest(json_extract(line, '$.data[*]')) AS e, generate_subscripts(json_extract(line, '$.data[*]'), 1) - 1 AS pos FROM v),
pe AS (SELECT extract_date, count(*) AS n_posts, count(DISTINCT json_extract_string(e, '$.id')) AS n_distinct_posts,
       count(*) FILTER (WHERE json_extract_string(e, '$.author_id') IS NULL) AS n_no_author,
       count(*) FILTER (WHERE CASE WHEN regexp_full_match(substr(json_extract_string(e, '$.created_at'), 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(json_extract_string(e, '$.created_at'), 1, 10) AS DATE) END IS NULL) AS n_bad_created_at FROM e GROUP BY 1)
SELECT l.extract_date, count(DISTINCT file_name) AS n_files, count(*) AS n_lines, count(*) FILTER (WHERE NOT ok) AS n_corrupt,
       count(*) FILTER (WHERE CASE WHEN ok THEN coalesce(json_array_length(line, '$.data'), 0) = 0 ELSE false END) AS n_empty_pages,
       coalesce(any_value(pe.n_posts), 0) AS n_posts, coalesce(any_value(pe.n_distinct_posts), 0) AS n_distinct_posts,
       coalesce(any_value(pe.n_no_author), 0) AS n_no_author, coalesce(any_value(pe.n_bad_created_at), 0) AS n_bad_created_at
FROM l LEFT JOIN pe ON pe.extract_date = l.extract_date GROUP BY l.extract_date
