-- Pages of whole cursor chains; a chain that fails anywhere lands nothing.
WITH RECURSIVE l AS (
  SELECT extract_date, file_name, line_no, cursor, line,
         CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS valid,
         CASE WHEN json_valid(line) THEN nullif(json_extract_string(line, '$.meta.next_token'), '') END AS token,
         count(*) OVER (PARTITION BY file_name, cursor) AS served
  FROM page_lines
), walk AS (
  SELECT file_name, extract_date, line_no, line, token, valid AND served = 1 AS good, 1 AS seq, [line_no] AS seen FROM l WHERE cursor IS NULL
  UNION ALL
  SELECT l.file_name, l.extract_date, l.line_no, l.line, l.token, l.valid AND l.served = 1 AND NOT list_contains(w.seen, l.line_no), w.seq + 1, list_append(w.seen, l.line_no)
  FROM walk w JOIN l ON l.file_name = w.file_name AND l.cursor = w.token
  WHERE w.good
), ends AS (
  SELECT file_name FROM walk GROUP BY file_name HAVING bool_and(good) AND count(*) FILTER (WHERE token IS NULL) = 1
)
SELECT extract_date, file_name, seq AS line_no, line FROM walk WHERE file_name IN (SELECT file_name FROM ends)
