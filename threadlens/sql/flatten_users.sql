-- One row per included author profile of every valid landed page.
WITH v AS (SELECT * FROM page_lines WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END),
u AS (SELECT extract_date, file_name, line_no, unnest(json_extract(line, '$.includes.users[*]')) AS u, generate_subscripts(json_extract(line, '$.includes.users[*]'), 1) - 1 AS pos FROM v)
SELECT extract_date, file_name, line_no, CAST(pos AS INTEGER) AS pos, json_extract_string(u, '$.created_at') AS created_at, json_extract_string(u, '$.id') AS id,
       json_extract_string(u, '$.name') AS name, json_extract_string(u, '$.username') AS username
FROM u
