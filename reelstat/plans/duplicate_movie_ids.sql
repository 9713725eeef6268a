-- Catalogue ids listed more than once.
SELECT movie_id, COUNT(*) AS listings, COUNT(DISTINCT title) AS distinct_titles
FROM movies WHERE movie_id IS NOT NULL
GROUP BY movie_id HAVING COUNT(*) > 1
