-- The four public metrics of every landed post as columns.
WITH v AS (SELECT * FROM page_lines WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END),
e AS (SELECT extract_date, file_name, line_no, unnest(json_extract(line, '$.data[*]')) AS e, generate_subscripts(json_extract(line, '$.data[*]'), 1) - 1 AS pos FROM v)
SELECT file_name, line_no, CAST(pos AS INTEGER) AS pos, json_extract_string(e, '$.id') AS id,
       CAST(json_extract(e, '$.public_metrics.like_count') AS BIGINT) AS like_count, CAST(json_extract(e, '$.public_metrics.quote_count') AS BIGINT) AS quote_count,
       CAST(json_extract(e, '$.public_metrics.reply_count') AS BIGINT) AS reply_count, CAST(json_extract(e, '$.public_metrics.retweet_count') AS BIGINT) AS retweet_count
FROM e
