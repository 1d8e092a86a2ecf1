-- Lenient UTC parse of the post time, and the unreadable-date flag.
SELECT post_id, ts, date IS NOT NULL AND ts IS NULL AS bad_date FROM (SELECT post_id, date, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?') THEN TRY_CAST(date AS TIMESTAMPTZ) END AS ts FROM (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY post_id) = 1) p)
