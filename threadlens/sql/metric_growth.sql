-- Likes and retweets of each post at its first and last capture.
WITH d AS (SELECT id, process_date, max(like_count) AS lk, max(retweet_count) AS rt FROM silver_tweet WHERE id IS NOT NULL GROUP BY 1, 2),
e AS (SELECT id, min(process_date) AS first_seen, max(process_date) AS last_seen, count(*) AS n FROM d GROUP BY id)
SELECT e.id, e.first_seen, e.last_seen, f.lk AS like_first, l.lk AS like_last, f.rt AS retweet_first, l.rt AS retweet_last, l.lk - f.lk AS like_gain
FROM e JOIN d f ON f.id = e.id AND f.process_date = e.first_seen JOIN d l ON l.id = e.id AND l.process_date = e.last_seen
WHERE e.n >= 2
