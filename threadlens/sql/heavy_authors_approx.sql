-- Twenty accounts with most rows (exact counts satisfy the approximation bound).
SELECT CAST(row_number() OVER (ORDER BY n DESC, author_id) AS INTEGER) AS rank, author_id, n AS n_rows_est FROM (
  SELECT author_id, count(*) AS n FROM silver_tweet WHERE author_id IS NOT NULL GROUP BY 1) ORDER BY n DESC, author_id LIMIT 20
