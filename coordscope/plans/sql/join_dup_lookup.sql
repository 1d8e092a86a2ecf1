-- Copy count of each post's exact text.
SELECT p.post_id, p.text_hash, coalesce(d.cross_author_dup_count, 0) AS cross_author_dup_count, CASE WHEN coalesce(d.cross_author_dup_count, 0) > 0 THEN 1 ELSE 0 END AS is_duplicate
FROM (SELECT post_id, CASE WHEN original_text IS NULL OR regexp_full_match(original_text, '[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]*') THEN '' ELSE md5(original_text) END AS text_hash FROM (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY post_id) = 1) q) p LEFT JOIN (SELECT text_hash, count(DISTINCT author_hash) AS cross_author_dup_count FROM (SELECT CASE WHEN original_text IS NULL OR regexp_full_match(original_text, '[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]*') THEN '' ELSE md5(original_text) END AS text_hash, author_hash FROM posts WHERE author_hash IS NOT NULL AND author_hash <> '') WHERE text_hash <> '' GROUP BY text_hash HAVING count(DISTINCT author_hash) >= 2) d ON p.text_hash = d.text_hash
