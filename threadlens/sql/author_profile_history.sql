-- Periods with unchanged handle and name per account.
WITH o AS (SELECT DISTINCT id, username, name, observed_at FROM author_archive),
c AS (SELECT *, CASE WHEN lag(observed_at) OVER w IS NULL OR lag(username) OVER w IS DISTINCT FROM username OR lag(name) OVER w IS DISTINCT FROM name THEN 1 ELSE 0 END AS starts
      FROM o WINDOW w AS (PARTITION BY id ORDER BY observed_at)),
p AS (SELECT id, username, name, observed_at AS valid_from FROM c WHERE starts = 1)
SELECT id, username, name, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) IS NULL AS is_current
FROM p
