-- Per run date: rows, ids, ids shared with the previous run, plain duplicate rows.
WITH ids AS (SELECT DISTINCT process_date, id FROM silver_tweet WHERE id IS NOT NULL)
SELECT r.process_date, r.n_rows, coalesce(i.n_ids, 0) AS n_ids, coalesce(s.n_shared, 0) AS n_shared_prev, r.n_rows - dr.n_distinct AS n_duplicate_rows
FROM (SELECT process_date, count(*) AS n_rows FROM silver_tweet GROUP BY 1) r
JOIN (SELECT process_date, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM silver_tweet) GROUP BY 1) dr ON dr.process_date = r.process_date
LEFT JOIN (SELECT process_date, count(*) AS n_ids FROM ids GROUP BY 1) i ON i.process_date = r.process_date
LEFT JOIN (SELECT a.process_date, count(*) AS n_shared FROM ids a JOIN ids b ON b.id = a.id AND b.process_date = a.process_date - 1 GROUP BY 1) s ON s.process_date = r.process_date
