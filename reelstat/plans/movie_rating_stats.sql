-- Every catalogue row with min, max and mean of its movie's non-null ratings.
WITH s AS (
    SELECT movie_id, MIN(rating) AS min_rating, MAX(rating) AS max_rating,
           AVG(rating) AS avg_rating
    FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL
    GROUP BY movie_id
)
SELECT m.movie_id, m.title, m.genres, s.min_rating, s.max_rating, s.avg_rating
FROM movies m LEFT JOIN s ON m.movie_id = s.movie_id
ORDER BY m.movie_id NULLS LAST
