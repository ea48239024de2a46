-- Replies to the brand without an answer in the same conversation within 24 hours, due before the archive ends.
WITH f AS (
  SELECT id, unnest(arg_min({'author_id': author_id, 'conversation_id': conversation_id, 'replied': in_reply_to_user_id, 'created_at': created_at}, archived_at)), min(archived_at) AS archived_at
  FROM post_archive GROUP BY id
), p AS (
  SELECT *, CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z') THEN TRY_CAST(replace(replace(created_at, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS t
  FROM f
), r AS (
  SELECT id, conversation_id, author_id, t AS reply_at, greatest(t + INTERVAL 24 HOUR, archived_at) AS due_at
  FROM p WHERE replied = 1287744903 AND author_id <> 1287744903 AND conversation_id IS NOT NULL AND t IS NOT NULL
)
SELECT * FROM r
WHERE due_at <= (SELECT max(archived_at) FROM post_archive) AND NOT EXISTS (
  SELECT 1 FROM p WHERE p.author_id = 1287744903 AND p.conversation_id = r.conversation_id AND p.t >= r.reply_at AND p.archived_at <= r.due_at
)
