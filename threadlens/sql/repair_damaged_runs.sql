-- Silver posts after every run date with a damaged file was searched again.
WITH RECURSIVE
l AS (SELECT file_name, extract_date, line_no, cursor,
             CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS ok,
             CASE WHEN json_valid(line) THEN CASE WHEN json_type(line) = 'OBJECT' THEN json_extract_string(line, '$.meta.next_token') END END AS tok
      FROM page_lines),
-- Follow each file's cursors; good stays NULL while the chain goes on.
walk AS (
  SELECT DISTINCT file_name, CAST(NULL AS VARCHAR) AS cur, CAST(NULL AS BOOLEAN) AS good, CAST([] AS INTEGER[]) AS seen FROM l
  UNION ALL
  SELECT w.file_name, x.m[1].tok,
         CASE WHEN len(x.m) <> 1 OR list_contains(w.seen, x.m[1].line_no) OR NOT x.m[1].ok THEN false
              WHEN x.m[1].tok IS NULL OR x.m[1].tok = '' THEN true END,
         list_append(w.seen, x.m[1].line_no)
  FROM walk w,
       LATERAL (SELECT coalesce(list(struct_pack(line_no := l.line_no, ok := l.ok, tok := l.tok)), []) AS m
                FROM l WHERE l.file_name = w.file_name AND l.cursor IS NOT DISTINCT FROM w.cur) x
  WHERE w.good IS NULL
),
damaged AS (SELECT DISTINCT extract_date FROM l WHERE file_name IN (SELECT file_name FROM walk WHERE NOT good)),
latest AS (SELECT DISTINCT ON (id) * FROM post_archive ORDER BY id, archived_at DESC),
hits AS (SELECT *, CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z')
                        THEN TRY_CAST(replace(replace(created_at, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS t
         FROM latest WHERE coalesce(regexp_matches(lower(text), '(^|[^\p{L}\p{N}_])novaloom($|[^\p{L}\p{N}_])'), false)),
runs AS (SELECT hits.*, CAST(t + INTERVAL 2 HOUR AS DATE) + k AS process_date FROM hits, (SELECT unnest([0, 1]) AS k) WHERE t IS NOT NULL),
posts AS (SELECT extract_date, unnest(json_extract(line, '$.data[*]')) AS e
          FROM page_lines WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END)
SELECT CAST(author_id AS VARCHAR) AS author_id, CAST(conversation_id AS VARCHAR) AS conversation_id, created_at, CAST(id AS VARCHAR) AS id,
       CAST(in_reply_to_user_id AS VARCHAR) AS in_reply_to_user_id, public_metrics.like_count AS like_count, public_metrics.quote_count AS quote_count,
       public_metrics.reply_count AS reply_count, public_metrics.retweet_count AS retweet_count, text, process_date, true AS repaired
FROM runs WHERE process_date IN (SELECT extract_date FROM damaged)
UNION ALL
SELECT json_extract_string(e, '$.author_id'), json_extract_string(e, '$.conversation_id'), json_extract_string(e, '$.created_at'),
       json_extract_string(e, '$.id'), json_extract_string(e, '$.in_reply_to_user_id'),
       CAST(json_extract(e, '$.public_metrics.like_count') AS BIGINT), CAST(json_extract(e, '$.public_metrics.quote_count') AS BIGINT),
       CAST(json_extract(e, '$.public_metrics.reply_count') AS BIGINT), CAST(json_extract(e, '$.public_metrics.retweet_count') AS BIGINT),
       json_extract_string(e, '$.text'), extract_date, false
FROM posts WHERE extract_date NOT IN (SELECT extract_date FROM damaged)
