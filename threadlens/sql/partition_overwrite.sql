-- Rows per run date after replacing 2024-05-20 with its liked rows and clearing 2024-05-21.
SELECT process_date, count(*) AS n_rows FROM silver_tweet
WHERE process_date NOT IN (DATE '2024-05-20', DATE '2024-05-21') OR (process_date = DATE '2024-05-20' AND like_count > 0)
GROUP BY 1
