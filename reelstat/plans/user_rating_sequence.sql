-- Every ratings row numbered within its user by time, movie, rating, arrival.
SELECT user_id, movie_id, rating, rated_at, received_at,
       ROW_NUMBER() OVER (PARTITION BY user_id
           ORDER BY rated_at ASC NULLS LAST, movie_id ASC NULLS LAST,
                    rating ASC NULLS LAST, received_at ASC NULLS LAST) AS rating_seq
FROM ratings
