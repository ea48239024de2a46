-- Silver exported as CSV and read back: the same rows.
SELECT * FROM silver_tweet
