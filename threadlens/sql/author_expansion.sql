-- Latest profiles of the authors of matching posts.
WITH latest AS (SELECT DISTINCT ON (id) * FROM post_archive ORDER BY id, archived_at DESC),
authors AS (SELECT DISTINCT author_id FROM latest WHERE coalesce(regexp_matches(lower(text), '(^|[^\p{L}\p{N}_])novaloom($|[^\p{L}\p{N}_])'), false) AND author_id IS NOT NULL)
SELECT DISTINCT ON (a.id) a.id, a.username, a.name, a.created_at FROM author_archive a JOIN authors ON authors.author_id = a.id ORDER BY a.id, a.observed_at DESC
