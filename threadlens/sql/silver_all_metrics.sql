WITH pages AS (
  SELECT extract_date, CAST(line AS JSON) AS page FROM page_lines
  WHERE json_valid(line) AND json_type(CASE WHEN json_valid(line) THEN line END) = 'OBJECT'
), posts AS (
  SELECT extract_date, unnest(CAST(page->'data' AS JSON[])) AS post FROM pages
), members AS (
  SELECT extract_date, post->>'id' AS id, post->'public_metrics' AS metrics, unnest(json_keys(post->'public_metrics')) AS metric FROM posts
)
SELECT extract_date AS process_date, id, metric, CAST(metrics->>metric AS BIGINT) AS value
FROM members
WHERE json_type(metrics->metric) IN ('UBIGINT', 'BIGINT')
