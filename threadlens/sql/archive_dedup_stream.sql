-- Each archived post once, from its earliest archived row.
SELECT DISTINCT ON (id) id, author_id, conversation_id, created_at, text, archived_at FROM post_archive ORDER BY id, archived_at
