-- Places of the rows of the movie statistics and of each user's top 3.
WITH top AS (
    SELECT user_id, movie_id, row_number() OVER (
        PARTITION BY user_id ORDER BY rating DESC NULLS LAST, movie_id NULLS LAST)::INTEGER AS rating_number
    FROM ratings
)
SELECT 'movies_stats' AS dataset, row_number() OVER (ORDER BY movie_id NULLS LAST, title NULLS LAST) AS position,
       NULL::BIGINT AS user_id, NULL::INTEGER AS rating_number, movie_id, title
FROM movies
UNION ALL
SELECT 'user_top_movies', row_number() OVER (ORDER BY user_id NULLS LAST, rating_number, title NULLS LAST),
       user_id, rating_number, movie_id, title
FROM top JOIN movies USING (movie_id) WHERE rating_number <= 3
