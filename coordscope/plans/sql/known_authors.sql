-- Posts of real authors with at least three posts.
SELECT post_id, original_text, english_keywords, sentiment, main_emotion, primary_theme, language, url, author_hash, date
FROM (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY post_id) = 1) q WHERE author_hash IS NOT NULL AND author_hash <> '' AND author_hash <> 'da39a3ee5e6b4b0d3255bfef95601890afd80709' AND author_hash IN (SELECT author_hash FROM (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY post_id) = 1) q2 WHERE author_hash IS NOT NULL AND author_hash <> '' AND author_hash <> 'da39a3ee5e6b4b0d3255bfef95601890afd80709' GROUP BY author_hash HAVING count(*) >= 3)
