-- Per-movie mean shrunk toward the overall mean with weight 50.
WITH r AS (SELECT movie_id, rating FROM ratings
           WHERE movie_id IS NOT NULL AND rating IS NOT NULL),
c AS (SELECT AVG(rating) AS c FROM r)
SELECT movie_id, COUNT(*) AS rating_count, AVG(rating) AS avg_rating,
       (COUNT(*) * AVG(rating) + 50 * ANY_VALUE(c.c)) / (COUNT(*) + 50) AS weighted_rating
FROM r, c GROUP BY movie_id
