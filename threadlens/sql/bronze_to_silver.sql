-- Silver posts of extract date 2024-05-20.
WITH v AS (SELECT * FROM page_lines WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END),
e AS (SELECT extract_date, file_name, line_no, unnest(json_extract(line, '$.data[*]')) AS e, generate_subscripts(json_extract(line, '$.data[*]'), 1) - 1 AS pos FROM v)
SELECT json_extract_string(e, '$.author_id') AS author_id, json_extract_string(e, '$.conversation_id') AS conversation_id,
       json_extract_string(e, '$.created_at') AS created_at, json_extract_string(e, '$.id') AS id, json_extract_string(e, '$.in_reply_to_user_id') AS in_reply_to_user_id,
       CAST(json_extract(e, '$.public_metrics.like_count') AS BIGINT) AS like_count, CAST(json_extract(e, '$.public_metrics.quote_count') AS BIGINT) AS quote_count,
       CAST(json_extract(e, '$.public_metrics.reply_count') AS BIGINT) AS reply_count, CAST(json_extract(e, '$.public_metrics.retweet_count') AS BIGINT) AS retweet_count,
       json_extract_string(e, '$.text') AS text, extract_date AS process_date
FROM e WHERE extract_date = DATE '2024-05-20'
