-- Null ids in the catalogue.
SELECT COUNT(*) FILTER (WHERE movie_id IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE movie_id IS NULL) = 0 AS passed
FROM movies
