-- Share of each real author's posts whose text two or more authors share.
SELECT r.author_hash, count(*) AS posts, avg(CASE WHEN coalesce(d.cross_author_dup_count, 0) > 1 THEN 1.0 ELSE 0.0 END) AS author_duplicate_ratio
FROM (SELECT author_hash, CASE WHEN original_text IS NULL OR regexp_full_match(original_text, '[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]*') THEN '' ELSE md5(original_text) END AS text_hash FROM (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY post_id) = 1) q WHERE author_hash IS NOT NULL AND author_hash <> '' AND author_hash <> 'da39a3ee5e6b4b0d3255bfef95601890afd80709') r LEFT JOIN (SELECT text_hash, count(DISTINCT author_hash) AS cross_author_dup_count FROM (SELECT CASE WHEN original_text IS NULL OR regexp_full_match(original_text, '[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]*') THEN '' ELSE md5(original_text) END AS text_hash, author_hash FROM posts WHERE author_hash IS NOT NULL AND author_hash <> '') WHERE text_hash <> '' GROUP BY text_hash HAVING count(DISTINCT author_hash) >= 2) d ON r.text_hash = d.text_hash GROUP BY r.author_hash
