-- Archived posts and their authors that mention each run of two or three words of the labelled posts.
WITH l AS (
  SELECT DISTINCT list_filter(regexp_split_to_array(lower(text), '[^\p{L}\p{Nd}]+'), lambda x: x <> '') AS w FROM labelled_posts
), phrases AS (
  SELECT DISTINCT array_to_string(w[i:i + n], ' ') AS phrase
  FROM (SELECT w, n, unnest(range(1, len(w) - n + 1)) AS i FROM l, (VALUES (1), (2)) v(n))
), p AS (
  SELECT id, arg_max({'a': author_id, 't': text}, archived_at) AS r FROM post_archive GROUP BY id
), w AS (
  SELECT id, r.a AS author_id, list_filter(regexp_split_to_array(lower(r.t), '[^\p{L}\p{Nd}]+'), lambda x: x <> '') AS w FROM p
), said AS (
  SELECT DISTINCT id, author_id, array_to_string(w[i:i + n], ' ') AS phrase
  FROM (SELECT *, unnest(range(1, len(w) - n + 1)) AS i FROM w, (VALUES (1), (2)) v(n))
)
SELECT phrase, count(id) AS n_posts, count(DISTINCT author_id) AS n_authors FROM phrases LEFT JOIN said USING (phrase) GROUP BY phrase
