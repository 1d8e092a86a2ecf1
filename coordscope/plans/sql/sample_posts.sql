-- Posts (one row per post id) whose unit value, the first 52 bits of the MD5 of 'post_id:42' over 2^52, is below 0.1.
SELECT post_id, original_text, english_keywords, sentiment, main_emotion, primary_theme, language, url, author_hash, date
FROM (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY post_id) = 1) p
WHERE CAST(('0x' || substr(md5(CAST(post_id AS VARCHAR) || ':42'), 1, 13)) AS BIGINT) / 4503599627370496.0 < 0.1
