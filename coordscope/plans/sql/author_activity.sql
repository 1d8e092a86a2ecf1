-- Activity per real author: posts, distinct languages, interpolated median gap in seconds between consecutive timed posts, distinct themes.
WITH p AS (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?') THEN TRY_CAST(date AS TIMESTAMPTZ) END AS ts
  FROM (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY post_id) = 1) q
  WHERE author_hash IS NOT NULL AND author_hash <> '' AND author_hash <> 'da39a3ee5e6b4b0d3255bfef95601890afd80709'),
g AS (SELECT author_hash, quantile_cont((us - prev) / 1e6, 0.5) AS median_interval_sec FROM (
  SELECT author_hash, epoch_us(ts) AS us, lag(epoch_us(ts)) OVER (PARTITION BY author_hash ORDER BY epoch_us(ts)) AS prev
  FROM p WHERE ts IS NOT NULL) WHERE prev IS NOT NULL GROUP BY author_hash)
SELECT a.author_hash, a.posts, a.languages, g.median_interval_sec, a.themes
FROM (SELECT author_hash, count(*) AS posts, count(DISTINCT language) AS languages, count(DISTINCT primary_theme) AS themes FROM p GROUP BY author_hash) a
LEFT JOIN g ON a.author_hash = g.author_hash
