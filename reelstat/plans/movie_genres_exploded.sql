-- One row per distinct (movie, genre).
SELECT DISTINCT movie_id, g AS genre FROM (
    SELECT movie_id, lower(trim(unnest(string_split(genres, '|')))) AS g
    FROM movies WHERE movie_id IS NOT NULL AND genres IS NOT NULL
) WHERE g <> '' AND g <> '(none)'
