-- Platform domain of each post's URL.
SELECT post_id, split_part(regexp_replace(url, '^(https?://)?(www\.)?', ''), '/', 1) AS domain FROM (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY post_id) = 1) p
