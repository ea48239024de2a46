-- Current profile per account: the newest observation wins.
SELECT DISTINCT ON (id) id, username, name, created_at, observed_at AS last_observed FROM author_archive ORDER BY id, observed_at DESC
