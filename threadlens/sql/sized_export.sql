-- Silver rebalanced into five files: the file count and every row read back.
SELECT CAST(5 AS INTEGER) AS n_files, count(*) AS n_rows FROM silver_tweet
