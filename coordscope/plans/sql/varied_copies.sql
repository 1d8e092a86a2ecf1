-- Texts of two or more real authors that are equal but for tags, mentions, punctuation, symbols, case and white space.
WITH p AS (
  SELECT author_hash, original_text, lower(array_to_string(list_filter(list_transform(
      list_filter(regexp_split_to_array(original_text, '[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]+'), lambda w: NOT starts_with(w, '#') AND NOT starts_with(w, '@')),
      lambda w: regexp_replace(w, '[\p{P}\p{S}]+', '', 'g')), lambda w: regexp_matches(w, '[\p{L}\p{N}]')), ' ')) AS core_text
  FROM (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY post_id) = 1)
  WHERE original_text IS NOT NULL AND author_hash IS NOT NULL AND author_hash NOT IN ('', 'da39a3ee5e6b4b0d3255bfef95601890afd80709')),
d AS (SELECT original_text FROM posts WHERE author_hash <> '' GROUP BY 1 HAVING count(DISTINCT author_hash) >= 2)
SELECT core_text, count(DISTINCT original_text) AS wordings, count(*) AS posts, count(DISTINCT author_hash) AS authors,
  count(*) FILTER (WHERE original_text NOT IN (SELECT original_text FROM d WHERE original_text IS NOT NULL)) AS missed_posts
FROM p WHERE core_text <> '' GROUP BY core_text HAVING count(DISTINCT author_hash) >= 2 AND count(DISTINCT original_text) >= 2
