-- Distinct authors per exact post text, texts shared by two or more authors.
SELECT text_hash, count(DISTINCT author_hash) AS cross_author_dup_count FROM (SELECT CASE WHEN original_text IS NULL OR regexp_full_match(original_text, '[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]*') THEN '' ELSE md5(original_text) END AS text_hash, author_hash FROM posts WHERE author_hash IS NOT NULL AND author_hash <> '') WHERE text_hash <> '' GROUP BY text_hash HAVING count(DISTINCT author_hash) >= 2
