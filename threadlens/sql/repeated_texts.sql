-- Normalised texts posted as five or more distinct posts.
SELECT text_norm, count(DISTINCT id) AS n_posts, count(DISTINCT author_id) AS n_authors FROM (
  SELECT id, author_id, trim(regexp_replace(lower(text), '[ \t\n\r\f\v]+', ' ', 'g')) AS text_norm FROM silver_tweet WHERE id IS NOT NULL)
GROUP BY text_norm HAVING count(DISTINCT id) >= 5
