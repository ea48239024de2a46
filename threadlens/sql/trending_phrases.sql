-- Pairs of words that a day uses far more than the seven days before, by log-likelihood ratio.
WITH p AS (
  SELECT id, (arg_max(text, {'d': process_date, 't': text})) AS text, min(CASE WHEN regexp_matches(substr(created_at, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_cast(substr(created_at, 1, 10) AS DATE) END) AS day
  FROM silver_tweet GROUP BY id
), w AS (
  SELECT id, day, list_filter(regexp_split_to_array(lower(text), '[^\p{L}\p{Nd}]+'), lambda x: x <> '') AS w FROM p WHERE day IS NOT NULL
), g AS (
  SELECT DISTINCT id, day, w[i] || ' ' || w[i + 1] AS phrase FROM (SELECT *, unnest(range(1, len(w))) AS i FROM w)
), c AS (SELECT day, phrase, count(*) AS a FROM g GROUP BY ALL),
t AS (SELECT day, count(*) AS n FROM w GROUP BY day),
x AS (
  SELECT c.day, phrase, a::DOUBLE AS a, n::DOUBLE AS n,
         coalesce((SELECT sum(q.a) FROM c q WHERE q.phrase = c.phrase AND q.day BETWEEN c.day - 7 AND c.day - 1), 0)::DOUBLE AS b,
         coalesce((SELECT sum(q.n) FROM t q WHERE q.day BETWEEN c.day - 7 AND c.day - 1), 0)::DOUBLE AS m
  FROM c JOIN t USING (day) WHERE a >= 3
), s AS (
  SELECT *, 2 * (a * ln(a * (n + m) / (n * (a + b)))
    + CASE WHEN b > 0 THEN b * ln(b * (n + m) / (m * (a + b))) ELSE 0 END
    + CASE WHEN n > a THEN (n - a) * ln((n - a) * (n + m) / (n * (n + m - a - b))) ELSE 0 END
    + CASE WHEN m > b THEN (m - b) * ln((m - b) * (n + m) / (m * (n + m - a - b))) ELSE 0 END) AS score
  FROM x WHERE m > 0 AND a / n > b / m
)
SELECT day AS created_date, CAST(row_number() OVER (PARTITION BY day ORDER BY round(score, 9) DESC, phrase) AS INTEGER) AS rank,
       phrase, a::BIGINT AS n_posts, b::BIGINT AS n_before, score
FROM s QUALIFY rank <= 10
