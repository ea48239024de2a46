WITH RECURSIVE links AS (
  SELECT id, in_reply_to_status_id AS up FROM reply_links WHERE in_reply_to_status_id < id
), chain AS (
  SELECT id, up, 1 AS depth FROM links
  UNION ALL
  SELECT c.id, l.up, c.depth + 1 FROM chain c JOIN links l ON l.id = c.up
), depths AS (
  SELECT id, max(depth) AS depth FROM chain GROUP BY id
), posts AS (
  SELECT id, conversation_id FROM (
    SELECT id, conversation_id, row_number() OVER (PARTITION BY id ORDER BY archived_at DESC) AS k FROM post_archive
  ) WHERE k = 1 AND conversation_id IS NOT NULL
), placed AS (
  SELECT p.id, p.conversation_id, coalesce(d.depth, 0) AS depth,
         row_number() OVER (PARTITION BY p.conversation_id ORDER BY coalesce(d.depth, 0) DESC, p.id) AS k,
         count(*) OVER (PARTITION BY p.conversation_id) AS n_posts
  FROM posts p LEFT JOIN depths d USING (id)
)
SELECT conversation_id, n_posts, depth AS max_depth, id AS deepest_post_id FROM placed WHERE k = 1
