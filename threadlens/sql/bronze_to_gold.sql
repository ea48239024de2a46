-- Gold over the silver posts flattened from every landed page.
WITH v AS (SELECT * FROM page_lines WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END),
e AS (SELECT extract_date, file_name, line_no, unnest(json_extract(line, '$.data[*]')) AS e, generate_subscripts(json_extract(line, '$.data[*]'), 1) - 1 AS pos FROM v),
s AS (SELECT json_extract_string(e, '$.author_id') AS author_id, json_extract_string(e, '$.conversation_id') AS conversation_id,
       json_extract_string(e, '$.created_at') AS created_at, json_extract_string(e, '$.id') AS id, json_extract_string(e, '$.in_reply_to_user_id') AS in_reply_to_user_id,
       CAST(json_extract(e, '$.public_metrics.like_count') AS BIGINT) AS like_count, CAST(json_extract(e, '$.public_metrics.quote_count') AS BIGINT) AS quote_count,
       CAST(json_extract(e, '$.public_metrics.reply_count') AS BIGINT) AS reply_count, CAST(json_extract(e, '$.public_metrics.retweet_count') AS BIGINT) AS retweet_count,
       json_extract_string(e, '$.text') AS text, extract_date AS process_date
FROM e),
p AS (SELECT *, CASE WHEN regexp_full_match(substr(created_at, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(created_at, 1, 10) AS DATE) END AS created_date FROM s),
b AS (SELECT author_id, conversation_id FROM s WHERE author_id = '1287744903')
SELECT created_date, count(DISTINCT p.id) AS n_tweets, count(DISTINCT p.conversation_id) AS n_conversation,
       CAST(count(b.conversation_id) AS BIGINT) AS brand_conversation,
       CAST(count(*) FILTER (WHERE p.in_reply_to_user_id = '1287744903') AS BIGINT) AS reply_brand,
       strftime(created_date, '%a') AS weekday
FROM p LEFT JOIN b ON b.conversation_id = p.conversation_id AND b.author_id <> p.author_id
GROUP BY created_date
