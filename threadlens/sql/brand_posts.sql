-- The brand's own rows, every copy.
SELECT author_id, conversation_id FROM silver_tweet WHERE author_id = '1287744903'
