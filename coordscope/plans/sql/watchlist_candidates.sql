-- Real authors off the watch list who posted a text that a listed author posted too.
WITH p AS (
  SELECT author_hash,
    CASE WHEN original_text IS NULL OR regexp_full_match(original_text, '[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]*') THEN '' ELSE md5(original_text) END AS text_hash
  FROM (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY post_id) = 1)
  WHERE author_hash IS NOT NULL AND author_hash NOT IN ('', 'da39a3ee5e6b4b0d3255bfef95601890afd80709')),
l AS (
  SELECT DISTINCT author_hash FROM p JOIN watchlist
  ON starts_with(lower(author_hash), lower(regexp_replace(author_prefix, '^[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]+$', '', 'g')))),
t AS (SELECT DISTINCT text_hash, author_hash AS listed FROM p WHERE text_hash <> '' AND author_hash IN (SELECT author_hash FROM l)),
o AS (SELECT * FROM p WHERE author_hash NOT IN (SELECT author_hash FROM l)),
c AS (SELECT author_hash, count(DISTINCT listed) AS listed_authors FROM o JOIN t ON o.text_hash = t.text_hash GROUP BY 1)
SELECT o.author_hash, count(*) AS posts, count(*) FILTER (WHERE text_hash IN (SELECT text_hash FROM t)) AS shared_posts,
  count(DISTINCT CASE WHEN text_hash IN (SELECT text_hash FROM t) THEN text_hash END) AS shared_texts, any_value(listed_authors) AS listed_authors
FROM o JOIN c ON o.author_hash = c.author_hash GROUP BY o.author_hash
