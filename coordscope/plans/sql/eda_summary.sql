-- One-row overview of the post table: size, real authors, time range, leading domain and language, median posts per author, most authors on one text.
WITH p AS (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY post_id) = 1),
t AS (SELECT author_hash, language,
        split_part(regexp_replace(url, '^(https?://)?(www\.)?', ''), '/', 1) AS domain,
        CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?') THEN TRY_CAST(date AS TIMESTAMPTZ) END AS ts,
        author_hash IS NOT NULL AND author_hash <> '' AND author_hash <> 'da39a3ee5e6b4b0d3255bfef95601890afd80709' AS real
      FROM p),
d AS (SELECT domain AS v, count(*) AS n FROM t WHERE domain IS NOT NULL GROUP BY domain),
l AS (SELECT language AS v, count(*) AS n FROM t WHERE language IS NOT NULL GROUP BY language),
a AS (SELECT author_hash, count(*) AS n FROM t WHERE real GROUP BY author_hash),
dup AS (SELECT count(DISTINCT author_hash) AS c FROM (SELECT CASE WHEN original_text IS NULL OR regexp_full_match(original_text, '[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]*') THEN '' ELSE md5(original_text) END AS text_hash, author_hash FROM posts WHERE author_hash IS NOT NULL AND author_hash <> '') WHERE text_hash <> '' GROUP BY text_hash HAVING count(DISTINCT author_hash) >= 2)
SELECT (SELECT count(*) FROM t) AS total_posts,
  (SELECT count(DISTINCT author_hash) FROM t WHERE real) AS real_authors,
  (SELECT 100.0 * sum(CASE WHEN real THEN 1 ELSE 0 END) / count(*) FROM t) AS has_author_pct,
  (SELECT min(ts) FROM t) AS min_ts, (SELECT max(ts) FROM t) AS max_ts,
  (SELECT v FROM d ORDER BY n DESC, v LIMIT 1) AS top_domain,
  (SELECT 100.0 * max(n) / sum(n) FROM d) AS top_domain_pct,
  (SELECT v FROM l ORDER BY n DESC, v LIMIT 1) AS top_language,
  (SELECT 100.0 * max(n) / sum(n) FROM l) AS top_language_pct,
  (SELECT quantile_cont(CAST(n AS DOUBLE), 0.5) FROM a) AS median_posts_per_author,
  (SELECT coalesce(max(c), 0) FROM dup) AS max_authors_per_text
