-- Per conversation: sizes of the pairwise left self-join to the brand's rows.
WITH b AS (SELECT author_id, conversation_id FROM silver_tweet WHERE author_id = '1287744903'),
p AS (SELECT row_number() OVER () AS rid, * FROM silver_tweet),
j AS (SELECT p.rid, p.conversation_id, b.conversation_id AS bc FROM p LEFT JOIN b ON b.conversation_id = p.conversation_id AND b.author_id <> p.author_id),
per_row AS (SELECT rid, any_value(conversation_id) AS conversation_id, count(bc) AS partners, count(*) AS join_rows FROM j GROUP BY rid)
SELECT r.conversation_id, count(*) AS n_rows,
       count(*) FILTER (WHERE s.author_id = '1287744903') AS n_brand_rows,
       count(*) FILTER (WHERE r.partners > 0) AS n_matched_rows,
       CAST(sum(r.join_rows) AS BIGINT) AS n_join_rows
FROM per_row r JOIN p s ON s.rid = r.rid
GROUP BY r.conversation_id
