-- Posts per day of active span per real author.
SELECT author_hash, count(*) AS posts, count(*) / (coalesce((epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6, 0) / 86400.0 + 1) AS author_posts_per_day
FROM (SELECT author_hash, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?') THEN TRY_CAST(date AS TIMESTAMPTZ) END AS ts FROM (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY post_id) = 1) q WHERE author_hash IS NOT NULL AND author_hash <> '' AND author_hash <> 'da39a3ee5e6b4b0d3255bfef95601890afd80709') GROUP BY author_hash
