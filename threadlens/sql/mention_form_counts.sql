-- Distinct posts writing the keyword as a handle, a hashtag or plain text.
SELECT 'handle' AS form, count(DISTINCT id) FILTER (WHERE regexp_matches(lower(text), '@novaloom($|[^\p{L}\p{N}_])')) AS n_posts FROM silver_tweet
UNION ALL
SELECT 'hashtag', count(DISTINCT id) FILTER (WHERE regexp_matches(lower(text), '#novaloom($|[^\p{L}\p{N}_])')) FROM silver_tweet
UNION ALL
SELECT 'plain', count(DISTINCT id) FILTER (WHERE regexp_matches(lower(text), '(^|[^\p{L}\p{N}_@#])novaloom($|[^\p{L}\p{N}_])')) FROM silver_tweet
