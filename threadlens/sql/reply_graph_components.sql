-- Communities of accounts linked by replies (brand left out): every account reachable from each account.
WITH RECURSIVE
e AS (SELECT DISTINCT TRY_CAST(author_id AS BIGINT) AS u, TRY_CAST(in_reply_to_user_id AS BIGINT) AS v FROM silver_tweet
      WHERE author_id IS NOT NULL AND in_reply_to_user_id IS NOT NULL AND author_id <> in_reply_to_user_id
        AND author_id <> '1287744903' AND in_reply_to_user_id <> '1287744903'
        AND TRY_CAST(author_id AS BIGINT) IS NOT NULL AND TRY_CAST(in_reply_to_user_id AS BIGINT) IS NOT NULL),
edges AS (SELECT u, v FROM e UNION SELECT v, u FROM e),
reach(src, node) AS (SELECT DISTINCT u, u FROM edges UNION SELECT r.src, x.v FROM reach r JOIN edges x ON x.u = r.node),
comp AS (SELECT src, min(node) AS c FROM reach GROUP BY src)
SELECT CAST(src AS VARCHAR) AS account_id, CAST(c AS VARCHAR) AS component, count(*) OVER (PARTITION BY c) AS n_members FROM comp
