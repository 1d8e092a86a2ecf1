-- Content hash of each post's text.
SELECT post_id, CASE WHEN original_text IS NULL OR regexp_full_match(original_text, '[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]*') THEN '' ELSE md5(original_text) END AS text_hash FROM (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY post_id) = 1) p
