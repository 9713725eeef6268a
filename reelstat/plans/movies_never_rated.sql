-- Catalogue ids without any non-null rating.
SELECT DISTINCT movie_id FROM movies
WHERE movie_id IS NOT NULL
  AND movie_id NOT IN (SELECT movie_id FROM ratings
                       WHERE movie_id IS NOT NULL AND rating IS NOT NULL)
