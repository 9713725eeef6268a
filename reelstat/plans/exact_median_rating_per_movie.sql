-- Lower median rating per movie.
SELECT movie_id, COUNT(*) AS rating_count,
       CAST(quantile_disc(rating, 0.5) AS INTEGER) AS median_rating
FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL GROUP BY movie_id
