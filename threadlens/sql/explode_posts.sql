-- One row per post of every valid landed page.
WITH v AS (SELECT * FROM page_lines WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END),
e AS (SELECT extract_date, file_name, line_no, unnest(json_extract(line, '$.data[*]')) AS e, generate_subscripts(json_extract(line, '$.data[*]'), 1) - 1 AS pos FROM v)
SELECT file_name, line_no, CAST(pos AS INTEGER) AS pos, json_extract_string(e, '$.id') AS id FROM e
