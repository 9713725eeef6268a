-- Each user's three best ratings over all rows, with titles of listed movies.
WITH r AS (
    SELECT user_id, movie_id, rating, row_number() OVER (
        PARTITION BY user_id ORDER BY rating DESC NULLS LAST, movie_id NULLS LAST)::INTEGER AS rating_number
    FROM ratings
)
SELECT user_id, movie_id, title, rating, rating_number FROM r JOIN movies USING (movie_id) WHERE rating_number <= 3
