-- Per-movie statistics over on-time rows (arrived at most two hours late).
SELECT movie_id, COUNT(*) AS rating_count, MIN(rating) AS min_rating,
       MAX(rating) AS max_rating, AVG(rating) AS avg_rating
FROM ratings
WHERE rated_at IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
  AND received_at <= to_timestamp(rated_at + 7200)
GROUP BY movie_id
