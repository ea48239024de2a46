-- Accounts linked by replies, and the triangles that each is part of.
WITH e AS (
  SELECT DISTINCT author_id AS a, in_reply_to_user_id AS b FROM silver_tweet WHERE author_id <> in_reply_to_user_id
), l AS (SELECT a, b FROM e UNION SELECT b, a FROM e),
d AS (SELECT a AS account_id, count(*) AS n FROM l GROUP BY a),
t AS (SELECT x.a AS account_id, count(*) AS n FROM l x JOIN l y ON y.a = x.b JOIN l z ON z.a = x.a AND z.b = y.b WHERE x.b < y.b GROUP BY x.a)
SELECT account_id, d.n AS n_linked, coalesce(t.n, 0) AS n_triangles, CASE WHEN d.n > 1 THEN coalesce(t.n, 0) / (d.n * (d.n - 1) / 2) ELSE 0 END AS clustering
FROM d LEFT JOIN t USING (account_id)
