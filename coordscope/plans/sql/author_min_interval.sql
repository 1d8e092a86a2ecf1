-- Shortest gap between consecutive timed posts per real author.
SELECT a.author_hash, coalesce(g.gap, 86400.0) AS author_min_interval_sec
FROM (SELECT DISTINCT author_hash FROM (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY post_id) = 1) q WHERE author_hash IS NOT NULL AND author_hash <> '' AND author_hash <> 'da39a3ee5e6b4b0d3255bfef95601890afd80709') a
LEFT JOIN (SELECT author_hash, min(us - prev) / 1e6 AS gap FROM (
  SELECT author_hash, epoch_us(ts) AS us, lag(epoch_us(ts)) OVER (PARTITION BY author_hash ORDER BY epoch_us(ts)) AS prev
  FROM (SELECT author_hash, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?') THEN TRY_CAST(date AS TIMESTAMPTZ) END AS ts FROM (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY post_id) = 1) q WHERE author_hash IS NOT NULL AND author_hash <> '' AND author_hash <> 'da39a3ee5e6b4b0d3255bfef95601890afd80709') WHERE ts IS NOT NULL) GROUP BY author_hash) g
ON a.author_hash = g.author_hash
