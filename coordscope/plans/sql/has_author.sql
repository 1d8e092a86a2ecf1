-- Real-author flag per post.
SELECT post_id, CASE WHEN author_hash IS NOT NULL AND author_hash <> '' AND author_hash <> 'da39a3ee5e6b4b0d3255bfef95601890afd80709' THEN 1 ELSE 0 END AS has_author FROM (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY post_id) = 1) p
