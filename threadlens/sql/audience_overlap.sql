-- People who reply to each of two tracked accounts, to both and to either.
WITH p AS (
  SELECT DISTINCT account_id, author_id FROM tracked_accounts JOIN silver_tweet ON in_reply_to_user_id = account_id::VARCHAR WHERE author_id <> account_id::VARCHAR
)
SELECT a.account_id AS account_a, b.account_id AS account_b,
       (SELECT count(*) FROM p WHERE account_id = a.account_id) AS n_a,
       (SELECT count(*) FROM p WHERE account_id = b.account_id) AS n_b,
       (SELECT count(*) FROM p JOIN p q USING (author_id) WHERE p.account_id = a.account_id AND q.account_id = b.account_id) AS n_both,
       (SELECT count(DISTINCT author_id) FROM p WHERE account_id IN (a.account_id, b.account_id)) AS n_either
FROM tracked_accounts a JOIN tracked_accounts b ON a.account_id < b.account_id
