-- Sharing count of each post's keyword fingerprint.
SELECT p.post_id, p.kw_fingerprint, coalesce(k.kw_fingerprint_shared, 0) AS kw_fingerprint_shared
FROM (SELECT post_id, CASE WHEN len(list_filter(list_transform(string_split(coalesce(english_keywords, ''), ','), lambda x: regexp_replace(x, '^[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]+$', '', 'g')), lambda x: x <> '')) = 0 THEN '' ELSE md5(array_to_string(list_sort(list_filter(list_transform(string_split(coalesce(english_keywords, ''), ','), lambda x: regexp_replace(x, '^[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]+$', '', 'g')), lambda x: x <> ''))[1:8], ',')) END AS kw_fingerprint FROM (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY post_id) = 1) q) p LEFT JOIN (SELECT kw_fingerprint, count(DISTINCT author_hash) AS kw_fingerprint_shared FROM (SELECT CASE WHEN len(list_filter(list_transform(string_split(coalesce(english_keywords, ''), ','), lambda x: regexp_replace(x, '^[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]+$', '', 'g')), lambda x: x <> '')) = 0 THEN '' ELSE md5(array_to_string(list_sort(list_filter(list_transform(string_split(coalesce(english_keywords, ''), ','), lambda x: regexp_replace(x, '^[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]+$', '', 'g')), lambda x: x <> ''))[1:8], ',')) END AS kw_fingerprint, author_hash FROM posts WHERE author_hash IS NOT NULL AND author_hash <> '') WHERE kw_fingerprint <> '' GROUP BY kw_fingerprint HAVING count(DISTINCT author_hash) >= 2) k ON p.kw_fingerprint = k.kw_fingerprint
