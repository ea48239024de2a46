-- Latest archived copies mentioning the keyword as a whole token.
WITH latest AS (SELECT DISTINCT ON (id) * FROM post_archive ORDER BY id, archived_at DESC)
SELECT id, author_id, created_at, text FROM latest WHERE coalesce(regexp_matches(lower(text), '(^|[^\p{L}\p{N}_])novaloom($|[^\p{L}\p{N}_])'), false)
