-- Ratings rows whose movie id is missing from the catalogue.
SELECT user_id, movie_id, rating, rated_at, received_at FROM ratings r
WHERE movie_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM movies m WHERE m.movie_id = r.movie_id)
