-- Accounts seen with two or more (handle, name) versions.
SELECT id, count(*) AS n_versions, min(f) AS first_seen, max(l) AS last_seen FROM (
  SELECT id, username, name, min(process_date) AS f, max(process_date) AS l FROM silver_user GROUP BY id, username, name)
GROUP BY id HAVING count(*) >= 2
