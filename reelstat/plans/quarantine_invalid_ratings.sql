-- Invalid ratings rows with the first reason they fail.
SELECT * FROM (
    SELECT user_id, movie_id, rating, rated_at, received_at,
        CASE WHEN user_id IS NULL THEN 'null_user'
             WHEN movie_id IS NULL THEN 'null_movie'
             WHEN rating IS NULL THEN 'null_rating'
             WHEN rating NOT BETWEEN 1 AND 5 THEN 'rating_out_of_range'
             WHEN rated_at IS NULL THEN 'null_time'
             WHEN NOT EXISTS (SELECT 1 FROM movies m WHERE m.movie_id = r.movie_id)
                 THEN 'unknown_movie' END AS reason
    FROM ratings r
) WHERE reason IS NOT NULL
