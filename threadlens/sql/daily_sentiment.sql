WITH ex AS (
  SELECT label_id, sentiment, lower(text) AS t FROM labelled_posts WHERE sentiment IN ('negative', 'neutral', 'positive')
), ew AS (
  SELECT sentiment, unnest(regexp_extract_all(t, '[\p{L}\p{N}]+')) AS word FROM ex
), vocabulary AS (SELECT DISTINCT word FROM ew),
labels AS (
  SELECT sentiment, ln(count(*) / (SELECT count(*) FROM ex)) AS prior,
         (SELECT count(*) FROM ew WHERE ew.sentiment = ex.sentiment) + (SELECT count(*) FROM vocabulary) AS total
  FROM ex GROUP BY sentiment
), model AS (
  SELECT v.word, l.sentiment, ln((count(ew.word) + 1) / l.total) AS lp
  FROM vocabulary v CROSS JOIN labels l LEFT JOIN ew ON ew.word = v.word AND ew.sentiment = l.sentiment
  GROUP BY v.word, l.sentiment, l.total
), latest AS (
  SELECT id, text FROM (SELECT id, text, row_number() OVER (PARTITION BY id ORDER BY process_date DESC, text DESC) AS k FROM silver_tweet) WHERE k = 1
), days AS (
  SELECT id, min(try_cast(substr(created_at, 1, 10) AS DATE)) AS created_date
  FROM silver_tweet WHERE regexp_matches(substr(created_at, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') GROUP BY id
), p AS (
  SELECT id, created_date, lower(text) AS t FROM latest JOIN days USING (id)
  WHERE created_date IS NOT NULL AND regexp_matches(lower(text), '(^|[^\p{L}\p{N}_])novaloom($|[^\p{L}\p{N}_])')
), pw AS (
  SELECT id, word, count(*) AS n FROM (SELECT id, unnest(regexp_extract_all(t, '[\p{L}\p{N}]+')) AS word FROM p) GROUP BY id, word
), scores AS (
  SELECT p.id, p.created_date, l.sentiment, l.prior + coalesce(s.lp, 0) AS score
  FROM p CROSS JOIN labels l
  LEFT JOIN (SELECT pw.id, m.sentiment, sum(pw.n * m.lp) AS lp FROM pw JOIN model m USING (word) GROUP BY ALL) s
    ON s.id = p.id AND s.sentiment = l.sentiment
), best AS (
  SELECT id, created_date, min(sentiment) AS sentiment
  FROM (SELECT *, max(score) OVER (PARTITION BY id) AS top FROM scores) WHERE score >= top - 1e-9 GROUP BY id, created_date
)
SELECT created_date, count(*) AS n_posts,
       avg((sentiment = 'negative')::INT) AS share_negative,
       avg((sentiment = 'neutral')::INT) AS share_neutral,
       avg((sentiment = 'positive')::INT) AS share_positive
FROM best GROUP BY created_date
