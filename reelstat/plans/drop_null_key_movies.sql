-- Catalogue rows with an id.
SELECT movie_id, title, genres FROM movies WHERE movie_id IS NOT NULL
