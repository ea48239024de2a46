-- Per landed file: follow the cursor chain from the line fetched without a cursor.
WITH RECURSIVE
l AS (SELECT file_name, extract_date, line_no, cursor,
             CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS ok,
             CASE WHEN json_valid(line) THEN CASE WHEN json_type(line) = 'OBJECT' THEN json_extract_string(line, '$.meta.next_token') END END AS tok
      FROM page_lines),
f AS (SELECT file_name, min(extract_date) AS extract_date, count(*) AS n_lines FROM l GROUP BY file_name),
walk AS (
  SELECT file_name, CAST(NULL AS VARCHAR) AS cur, 0 AS nread, 0 AS nreached, CAST(NULL AS VARCHAR) AS status, CAST([] AS INTEGER[]) AS seen, 0 AS step
  FROM f
  UNION ALL
  SELECT w.file_name,
         x.m[1].tok AS cur,
         w.nread + CASE WHEN len(x.m) = 1 AND NOT list_contains(w.seen, x.m[1].line_no) THEN 1 ELSE 0 END,
         w.nreached + CASE WHEN len(x.m) = 1 AND NOT list_contains(w.seen, x.m[1].line_no) AND x.m[1].ok THEN 1 ELSE 0 END,
         CASE WHEN len(x.m) > 1 THEN 'repeated'
              WHEN len(x.m) = 0 THEN 'broken'
              WHEN list_contains(w.seen, x.m[1].line_no) THEN 'repeated'
              WHEN NOT x.m[1].ok THEN 'corrupt'
              WHEN x.m[1].tok IS NULL OR x.m[1].tok = '' THEN 'ok' END,
         list_append(w.seen, x.m[1].line_no),
         w.step + 1
  FROM walk w,
       LATERAL (SELECT coalesce(list(struct_pack(line_no := l.line_no, ok := l.ok, tok := l.tok)), []) AS m
                FROM l WHERE l.file_name = w.file_name AND l.cursor IS NOT DISTINCT FROM w.cur) x
  WHERE w.status IS NULL
)
SELECT w.file_name, f.extract_date, CAST(f.n_lines AS INTEGER) AS n_lines, CAST(w.nreached AS INTEGER) AS n_reached,
       CAST(f.n_lines - w.nread AS INTEGER) AS n_unreached, w.status
FROM walk w JOIN f ON f.file_name = w.file_name
WHERE w.status IS NOT NULL
