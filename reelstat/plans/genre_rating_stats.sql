-- Ratings per genre, each counted once per genre of its movie.
WITH mg AS (
    SELECT DISTINCT movie_id, g AS genre FROM (
        SELECT movie_id, lower(trim(unnest(string_split(genres, '|')))) AS g
        FROM movies WHERE movie_id IS NOT NULL AND genres IS NOT NULL
    ) WHERE g <> '' AND g <> '(none)'
)
SELECT mg.genre, COUNT(*) AS rating_count, AVG(r.rating) AS avg_rating,
       COUNT(DISTINCT r.movie_id) AS movie_count
FROM ratings r JOIN mg ON r.movie_id = mg.movie_id
WHERE r.rating IS NOT NULL
GROUP BY mg.genre
