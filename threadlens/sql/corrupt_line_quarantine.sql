-- Landed lines that are not one complete JSON object.
SELECT extract_date, file_name, line_no, CAST(length(line) AS INTEGER) AS n_chars FROM page_lines WHERE NOT CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
