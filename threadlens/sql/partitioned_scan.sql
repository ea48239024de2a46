-- Silver written partitioned by run date and read back: the same rows.
SELECT * FROM silver_tweet
