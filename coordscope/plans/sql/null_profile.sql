-- Null count and percent per stored column.
SELECT column_name, position, null_count, 100.0 * null_count / n AS null_pct FROM (
  SELECT 'post_id' AS column_name, 1 AS position, count(*) - count(post_id) AS null_count, count(*) AS n FROM posts
  UNION ALL SELECT 'original_text', 2, count(*) - count(original_text), count(*) FROM posts
  UNION ALL SELECT 'english_keywords', 3, count(*) - count(english_keywords), count(*) FROM posts
  UNION ALL SELECT 'sentiment', 4, count(*) - count(sentiment), count(*) FROM posts
  UNION ALL SELECT 'main_emotion', 5, count(*) - count(main_emotion), count(*) FROM posts
  UNION ALL SELECT 'primary_theme', 6, count(*) - count(primary_theme), count(*) FROM posts
  UNION ALL SELECT 'language', 7, count(*) - count(language), count(*) FROM posts
  UNION ALL SELECT 'url', 8, count(*) - count(url), count(*) FROM posts
  UNION ALL SELECT 'author_hash', 9, count(*) - count(author_hash), count(*) FROM posts
  UNION ALL SELECT 'date', 10, count(*) - count(date), count(*) FROM posts
  UNION ALL SELECT 'ingested_at', 11, count(*) - count(ingested_at), count(*) FROM posts)
