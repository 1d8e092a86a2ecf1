-- Sample standard deviation of sentiment per real author.
SELECT author_hash, coalesce(stddev_samp(CAST(coalesce(sentiment, CAST(0 AS FLOAT)) AS DOUBLE)), 0.0) AS author_sentiment_std
FROM (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY post_id) = 1) q WHERE author_hash IS NOT NULL AND author_hash <> '' AND author_hash <> 'da39a3ee5e6b4b0d3255bfef95601890afd80709' GROUP BY author_hash
