-- Rows and mean rating per UTC hour of event time, on-time rows only.
SELECT (rated_at // 3600) * 3600 AS window_start, COUNT(*) AS rating_rows,
       AVG(rating) AS avg_rating
FROM ratings
WHERE rated_at IS NOT NULL AND received_at <= to_timestamp(rated_at + 7200)
GROUP BY 1
