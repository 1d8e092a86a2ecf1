-- Texts that each real author posted first or after others, counting only texts of two or more authors.
WITH p AS (
  SELECT author_hash,
    CASE WHEN original_text IS NULL OR regexp_full_match(original_text, '[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]*') THEN '' ELSE md5(original_text) END AS text_hash,
    CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?') THEN TRY_CAST(date AS TIMESTAMPTZ) END AS ts
  FROM posts WHERE author_hash IS NOT NULL AND author_hash NOT IN ('', 'da39a3ee5e6b4b0d3255bfef95601890afd80709')),
a AS (SELECT text_hash, author_hash, epoch_us(min(ts)) AS us FROM p WHERE text_hash <> '' AND ts IS NOT NULL GROUP BY 1, 2),
s AS (SELECT *, us - min(us) OVER (PARTITION BY text_hash) AS late, count(*) OVER (PARTITION BY text_hash) AS authors FROM a),
f AS (SELECT *, count(*) FILTER (WHERE late > 0) OVER (PARTITION BY text_hash) AS later FROM s WHERE authors >= 2)
SELECT author_hash, count(*) FILTER (WHERE late = 0) AS started, count(*) FILTER (WHERE late > 0) AS followed,
  coalesce(sum(later) FILTER (WHERE late = 0), 0)::BIGINT AS followers, quantile_cont(late / 1e6, 0.5) FILTER (WHERE late > 0) AS median_delay_sec
FROM f GROUP BY author_hash
