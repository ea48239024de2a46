-- Rows replying to the brand flagged 1, others 0.
SELECT id, process_date, in_reply_to_user_id, CAST(coalesce(in_reply_to_user_id = '1287744903', false) AS INTEGER) AS reply_flag FROM silver_tweet
