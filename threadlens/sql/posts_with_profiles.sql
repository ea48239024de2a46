-- Archived posts with the profile that was observed last before they were written, else first after.
WITH p AS (
  SELECT id, unnest(arg_max({'author_id': author_id, 'conversation_id': conversation_id, 'created_at': created_at, 'text': text}, archived_at)) FROM post_archive GROUP BY id
), t AS (SELECT *, coalesce(CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z') THEN TRY_CAST(replace(replace(created_at, 'T', ' '), 'Z', '') AS TIMESTAMP) END, TIMESTAMP '9999-12-31') AS t FROM p)
SELECT t.id, t.author_id, t.conversation_id, t.created_at, t.text, a.username, a.name, a.observed_at
FROM t LEFT JOIN author_archive a ON a.id = t.author_id
QUALIFY row_number() OVER (PARTITION BY t.id ORDER BY a.observed_at > t, CASE WHEN a.observed_at > t THEN epoch(a.observed_at) ELSE -epoch(a.observed_at) END) = 1
