-- Distinct raters per movie.
SELECT movie_id, COUNT(DISTINCT user_id) AS raters
FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id
