-- Mean pairwise Jaccard of each real author's keyword sets (untrimmed comma parts); at most 50 sets, those with the smallest MD5 of the post id.
WITH p AS (SELECT * FROM (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY post_id) = 1) q
  WHERE author_hash IS NOT NULL AND author_hash <> '' AND author_hash <> 'da39a3ee5e6b4b0d3255bfef95601890afd80709'),
s AS (SELECT author_hash, post_id, list_distinct(string_split(english_keywords, ',')) AS kw FROM p
  WHERE english_keywords IS NOT NULL AND english_keywords <> ''),
c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY author_hash ORDER BY md5(CAST(post_id AS VARCHAR)), post_id) AS rn FROM s) WHERE rn <= 50),
j AS (SELECT a.author_hash, avg(CAST(len(list_intersect(a.kw, b.kw)) AS DOUBLE) / (len(a.kw) + len(b.kw) - len(list_intersect(a.kw, b.kw)))) AS m
  FROM c a JOIN c b ON a.author_hash = b.author_hash AND a.rn < b.rn GROUP BY a.author_hash),
n AS (SELECT author_hash, count(CASE WHEN english_keywords IS NOT NULL AND english_keywords <> '' THEN 1 END) AS n_sets FROM p GROUP BY author_hash)
SELECT n.author_hash, n.n_sets, coalesce(j.m, 0.0) AS author_mean_jaccard FROM n LEFT JOIN j ON n.author_hash = j.author_hash
