-- Waves in which at least two real authors posted the same text, each post within 300 seconds of the one before.
WITH p AS (
  SELECT author_hash, split_part(regexp_replace(url, '^(https?://)?(www\.)?', ''), '/', 1) AS domain,
    CASE WHEN original_text IS NULL OR regexp_full_match(original_text, '[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]*') THEN '' ELSE md5(original_text) END AS text_hash,
    CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?') THEN TRY_CAST(date AS TIMESTAMPTZ) END AS ts
  FROM (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY post_id) = 1)
  WHERE author_hash IS NOT NULL AND author_hash NOT IN ('', 'da39a3ee5e6b4b0d3255bfef95601890afd80709')),
s AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER w <= INTERVAL 300 SECONDS THEN 0 ELSE 1 END AS starts
  FROM p WHERE text_hash <> '' AND ts IS NOT NULL WINDOW w AS (PARTITION BY text_hash ORDER BY ts)),
n AS (SELECT *, sum(starts) OVER (PARTITION BY text_hash ORDER BY ts ROWS UNBOUNDED PRECEDING) AS wave FROM s)
SELECT text_hash, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS posts, count(DISTINCT author_hash) AS authors, count(DISTINCT domain) AS domains
FROM n GROUP BY text_hash, wave HAVING count(DISTINCT author_hash) >= 2
