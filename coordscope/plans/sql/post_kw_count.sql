-- Non-blank comma parts of each post's keywords.
SELECT post_id, len(list_filter(list_transform(string_split(coalesce(english_keywords, ''), ','), lambda x: regexp_replace(x, '^[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]+$', '', 'g')), lambda x: x <> '')) AS kw_count FROM (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY post_id) = 1) p
