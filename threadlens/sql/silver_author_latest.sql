-- Latest profile per id of the silver author table.
WITH mx AS (SELECT id, max(process_date) AS pd, count(*) AS n_rows FROM silver_user GROUP BY id)
SELECT u.id, max(username) AS username, max(name) AS name, max(created_at) AS created_at, mx.pd AS last_seen, any_value(mx.n_rows) AS n_rows
FROM silver_user u JOIN mx ON mx.id = u.id AND mx.pd = u.process_date GROUP BY u.id, mx.pd
