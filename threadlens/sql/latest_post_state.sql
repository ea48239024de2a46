-- Current state of every post: values of its latest run date, first and last seen, copies.
WITH mx AS (SELECT id, max(process_date) AS pd, min(process_date) AS first_seen, count(*) AS n FROM silver_tweet WHERE id IS NOT NULL GROUP BY id)
SELECT s.id, max(author_id) AS author_id, max(conversation_id) AS conversation_id, max(created_at) AS created_at, max(in_reply_to_user_id) AS in_reply_to_user_id,
       max(like_count) AS like_count, max(quote_count) AS quote_count, max(reply_count) AS reply_count, max(retweet_count) AS retweet_count, max(text) AS text,
       any_value(mx.first_seen) AS first_seen, mx.pd AS last_seen, any_value(mx.n) AS n_copies
FROM silver_tweet s JOIN mx ON mx.id = s.id AND mx.pd = s.process_date GROUP BY s.id, mx.pd
