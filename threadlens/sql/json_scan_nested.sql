-- Per landed line: valid or not, and its page sizes and cursor.
SELECT file_name, line_no, ok AS valid,
       CASE WHEN ok AND json_type(line, '$.data') = 'ARRAY' THEN CAST(json_array_length(line, '$.data') AS INTEGER) END AS n_posts,
       CASE WHEN ok AND json_type(line, '$.includes.users') = 'ARRAY' THEN CAST(json_array_length(line, '$.includes.users') AS INTEGER) END AS n_users,
       CASE WHEN ok THEN json_extract_string(line, '$.meta.next_token') END AS next_token,
       CASE WHEN ok THEN CAST(json_extract(line, '$.meta.result_count') AS BIGINT) END AS result_count
FROM (SELECT *, CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS ok FROM page_lines)
