-- Per silver row: brand rows sharing its conversation (0 for brand or NULL authors).
WITH m AS (SELECT conversation_id, count(*) AS m FROM silver_tweet WHERE author_id = '1287744903' AND conversation_id IS NOT NULL GROUP BY 1)
SELECT p.id, p.process_date, p.author_id, p.conversation_id,
       CAST(CASE WHEN p.author_id IS NOT NULL AND p.author_id <> '1287744903' THEN coalesce(m.m, 0) ELSE 0 END AS BIGINT) AS n_brand_rows,
       CAST(CASE WHEN p.author_id IS NOT NULL AND p.author_id <> '1287744903' AND coalesce(m.m, 0) > 0 THEN 1 ELSE 0 END AS INTEGER) AS conversation_flag
FROM silver_tweet p LEFT JOIN m ON m.conversation_id = p.conversation_id
