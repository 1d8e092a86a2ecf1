-- Code points of each post's text.
SELECT post_id, length(coalesce(original_text, '')) AS text_len FROM (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY post_id) = 1) p
