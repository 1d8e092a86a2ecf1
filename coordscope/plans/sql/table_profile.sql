-- Each required column of the stored posts: present, its type by Spark's name, stored rows and distinct post ids.
WITH req AS (SELECT unnest(['post_id', 'original_text', 'english_keywords', 'sentiment', 'main_emotion', 'primary_theme', 'language', 'url', 'author_hash', 'date']) AS column_name),
cols AS (SELECT column_name, CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
    WHEN 'FLOAT' THEN 'float' WHEN 'DOUBLE' THEN 'double' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
    WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END AS data_type
  FROM information_schema.columns WHERE table_name = 'posts'),
c AS (SELECT count(*) AS row_count, count(DISTINCT post_id) AS distinct_post_ids FROM posts)
SELECT req.column_name, cols.column_name IS NOT NULL AS present, cols.data_type, c.row_count, c.distinct_post_ids
FROM req LEFT JOIN cols ON req.column_name = cols.column_name CROSS JOIN c
