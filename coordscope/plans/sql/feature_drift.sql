-- Kolmogorov-Smirnov distance of each new day's post features from those of the posts collected before 11 March 2026.
WITH p AS (
  SELECT *, ingested_at < TIMESTAMP '2026-03-11' AS known,
    CASE WHEN original_text IS NULL OR regexp_full_match(original_text, '[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]*') THEN '' ELSE md5(original_text) END AS th,
    list_sort(list_filter(list_transform(string_split(coalesce(english_keywords, ''), ','),
      lambda x: regexp_replace(x, '^[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]+$', '', 'g')), lambda x: x <> '')) AS kws
  FROM (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY post_id) = 1)),
d AS (SELECT th, count(DISTINCT author_hash) AS n FROM p WHERE known AND author_hash <> '' AND th <> '' GROUP BY 1 HAVING n >= 2),
k AS (SELECT kws[1:8] AS fp, count(DISTINCT author_hash) AS n FROM p WHERE known AND author_hash <> '' AND len(kws) > 0 GROUP BY 1 HAVING n >= 2),
f AS (
  SELECT CASE WHEN known THEN NULL ELSE CAST(ingested_at AS DATE) END AS day, unnest([
    {'feature': 'text_len', 'v': CAST(length(coalesce(original_text, '')) AS DOUBLE)},
    {'feature': 'kw_count', 'v': CAST(len(kws) AS DOUBLE)},
    {'feature': 'kw_density', 'v': len(kws) / (length(coalesce(original_text, '')) + 1)},
    {'feature': 'sentiment', 'v': CAST(coalesce(sentiment, 0) AS DOUBLE)},
    {'feature': 'sentiment_extreme', 'v': CAST(abs(coalesce(sentiment, CAST(0 AS FLOAT))) > CAST(0.8 AS FLOAT) AS DOUBLE)},
    {'feature': 'is_duplicate', 'v': CAST(d.n IS NOT NULL AS DOUBLE)},
    {'feature': 'has_author', 'v': CAST(coalesce(author_hash, '') NOT IN ('', 'da39a3ee5e6b4b0d3255bfef95601890afd80709') AS DOUBLE)},
    {'feature': 'cross_author_dup_count', 'v': CAST(coalesce(d.n, 0) AS DOUBLE)},
    {'feature': 'kw_fingerprint_shared', 'v': CAST(coalesce(k.n, 0) AS DOUBLE)}], recursive := true)
  FROM p LEFT JOIN d ON p.th = d.th LEFT JOIN k ON p.kws[1:8] = k.fp),
old AS (SELECT feature, v, count(*) AS n FROM f WHERE day IS NULL GROUP BY 1, 2),
days AS (SELECT day, feature, count(*) AS posts, avg(v) AS day_mean FROM f WHERE day IS NOT NULL GROUP BY 1, 2),
steps AS (
  SELECT day, feature, v, 0 AS known_n, count(*) AS day_n FROM f WHERE day IS NOT NULL GROUP BY 1, 2, 3
  UNION ALL SELECT day, old.feature, v, n, 0 FROM old JOIN days ON old.feature = days.feature),
cum AS (
  SELECT day, feature, sum(known_n) OVER w AS ku, sum(day_n) OVER w AS du FROM steps WINDOW w AS (PARTITION BY day, feature ORDER BY v)),
total AS (SELECT feature, sum(n) AS n, sum(v * n) / sum(n) AS known_mean FROM old GROUP BY 1)
SELECT days.day, days.feature, any_value(posts) AS posts, any_value(known_mean) AS known_mean, any_value(day_mean) AS day_mean,
  max(abs(ku / total.n - du / posts)) AS drift
FROM days JOIN cum ON days.day = cum.day AND days.feature = cum.feature LEFT JOIN total ON days.feature = total.feature GROUP BY 1, 2
