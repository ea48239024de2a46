-- Silver posts of the runs of 2024-05-26 .. 2024-05-30.
WITH latest AS (SELECT DISTINCT ON (id) * FROM post_archive ORDER BY id, archived_at DESC),
m AS (SELECT *, CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z') THEN TRY_CAST(replace(replace(created_at, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS t FROM latest WHERE coalesce(regexp_matches(lower(text), '(^|[^\p{L}\p{N}_])novaloom($|[^\p{L}\p{N}_])'), false)),
runs AS (SELECT m.*, CAST(t + INTERVAL 2 HOUR AS DATE) + k AS process_date FROM m, (SELECT unnest([0, 1]) AS k) WHERE t IS NOT NULL)
SELECT CAST(author_id AS VARCHAR) AS author_id, CAST(conversation_id AS VARCHAR) AS conversation_id, created_at, CAST(id AS VARCHAR) AS id,
       CAST(in_reply_to_user_id AS VARCHAR) AS in_reply_to_user_id, public_metrics.like_count AS like_count, public_metrics.quote_count AS quote_count,
       public_metrics.reply_count AS reply_count, public_metrics.retweet_count AS retweet_count, text, process_date
FROM runs WHERE process_date BETWEEN DATE '2024-05-26' AND DATE '2024-05-30'
