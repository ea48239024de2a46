-- Posts on the pages reached along every search's cursor chain, up to where it ends or breaks.
WITH RECURSIVE
l AS (SELECT file_name, extract_date, line_no, cursor,
             CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS ok,
             CASE WHEN json_valid(line) THEN CASE WHEN json_type(line) = 'OBJECT' THEN json_extract_string(line, '$.meta.next_token') END END AS tok,
             CASE WHEN json_valid(line) THEN CASE WHEN json_type(line) = 'OBJECT' THEN coalesce(json_array_length(line, '$.data'), 0) END END AS n
      FROM page_lines),
f AS (SELECT file_name, min(extract_date) AS extract_date, count(*) AS n_lines FROM l GROUP BY file_name),
walk AS (
  SELECT file_name, CAST(NULL AS VARCHAR) AS cur, 0 AS nread, 0 AS nreached, CAST(NULL AS VARCHAR) AS status, CAST([] AS INTEGER[]) AS seen, 0 AS step,
         CAST(NULL AS INTEGER) AS line_no, CAST(NULL AS INTEGER) AS n_posts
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
         w.step + 1,
         x.m[1].line_no,
         CAST(x.m[1].n AS INTEGER)
  FROM walk w,
       LATERAL (SELECT coalesce(list(struct_pack(line_no := l.line_no, ok := l.ok, tok := l.tok, n := l.n)), []) AS m
                FROM l WHERE l.file_name = w.file_name AND l.cursor IS NOT DISTINCT FROM w.cur) x
  WHERE w.status IS NULL
)
SELECT w.file_name, w.step AS page_seq, CAST(i AS INTEGER) AS position,
       p ->> '$.id' AS id, p ->> '$.author_id' AS author_id, p ->> '$.conversation_id' AS conversation_id, p ->> '$.created_at' AS created_at, p ->> '$.text' AS text
FROM (SELECT * FROM walk WHERE step > 0 AND coalesce(status, 'ok') = 'ok') w
JOIN (SELECT DISTINCT file_name, line_no, line FROM page_lines) l USING (file_name, line_no),
     LATERAL (SELECT unnest(range(1, CAST(coalesce(json_array_length(l.line, '$.data'), 0) AS BIGINT) + 1)) AS i),
     LATERAL (SELECT json_extract(l.line, '$.data[' || (i - 1) || ']') AS p)
