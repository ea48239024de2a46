-- Per run date: distinct authors and first-time authors.
WITH s AS (SELECT DISTINCT process_date, id FROM silver_user), f AS (SELECT id, min(process_date) AS pd FROM s GROUP BY id)
SELECT a.process_date, a.n_authors, coalesce(n.n_new, 0) AS n_new
FROM (SELECT process_date, count(*) AS n_authors FROM s GROUP BY 1) a LEFT JOIN (SELECT pd, count(*) AS n_new FROM f GROUP BY 1) n ON n.pd = a.process_date
