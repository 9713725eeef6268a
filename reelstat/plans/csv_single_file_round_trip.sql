-- The catalogue, unchanged.
SELECT movie_id, title, genres FROM movies
