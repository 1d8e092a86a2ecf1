-- Extreme sentiment flag, compared in 32-bit float.
SELECT post_id, coalesce(sentiment, CAST(0 AS FLOAT)) AS sentiment, CASE WHEN abs(coalesce(sentiment, CAST(0 AS FLOAT))) > CAST(0.8 AS FLOAT) THEN 1 ELSE 0 END AS sentiment_extreme FROM (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY post_id) = 1) p
