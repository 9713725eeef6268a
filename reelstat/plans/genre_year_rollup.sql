-- Rating counts by genre and release year with genre subtotals and a total.
WITH listing AS (
    SELECT movie_id, genres, regexp_replace(title, '\s+$', '') AS t
    FROM movies WHERE movie_id IS NOT NULL AND genres IS NOT NULL
), pairs AS (
    SELECT DISTINCT movie_id, genre, release_year FROM (
        SELECT movie_id, lower(trim(unnest(string_split(genres, '|')))) AS genre,
               CASE WHEN regexp_matches(t, '\([0-9]{4}\)$')
                    THEN CAST(regexp_extract(t, '\(([0-9]{4})\)$', 1) AS INTEGER) END
                   AS release_year
        FROM listing
    ) WHERE genre <> '' AND genre <> '(none)'
), base AS (
    SELECT p.genre, p.release_year, COUNT(*) AS rating_count
    FROM ratings r JOIN pairs p ON r.movie_id = p.movie_id
    WHERE r.rating IS NOT NULL
    GROUP BY p.genre, p.release_year
)
SELECT 'genre_year' AS level, genre, release_year, rating_count FROM base
UNION ALL
SELECT 'genre', genre, CAST(NULL AS INTEGER), SUM(rating_count)::BIGINT FROM base GROUP BY genre
UNION ALL
SELECT 'all', NULL, CAST(NULL AS INTEGER), SUM(rating_count)::BIGINT FROM base
