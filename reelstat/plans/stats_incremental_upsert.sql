-- Per-movie statistics over all ratings at once.
SELECT movie_id, COUNT(*) AS rating_count, SUM(rating)::BIGINT AS rating_sum,
       MIN(rating) AS min_rating, MAX(rating) AS max_rating,
       SUM(rating) / COUNT(*) AS avg_rating
FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL GROUP BY movie_id
