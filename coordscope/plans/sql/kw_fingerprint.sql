-- Keyword fingerprint of each post.
SELECT post_id, CASE WHEN len(list_filter(list_transform(string_split(coalesce(english_keywords, ''), ','), lambda x: regexp_replace(x, '^[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]+$', '', 'g')), lambda x: x <> '')) = 0 THEN '' ELSE md5(array_to_string(list_sort(list_filter(list_transform(string_split(coalesce(english_keywords, ''), ','), lambda x: regexp_replace(x, '^[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]+$', '', 'g')), lambda x: x <> ''))[1:8], ',')) END AS kw_fingerprint FROM (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY post_id) = 1) p
