-- Stored posts, only the columns the lookups and post features read, sentiment as a 32-bit float.
SELECT post_id, original_text, english_keywords, CAST(sentiment AS FLOAT) AS sentiment, author_hash FROM posts
