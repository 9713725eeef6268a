-- Every ratings row with its movie's min, max and mean rating.
SELECT user_id, movie_id, rating, rated_at, received_at,
       MIN(rating) OVER (PARTITION BY movie_id) AS movie_min,
       MAX(rating) OVER (PARTITION BY movie_id) AS movie_max,
       AVG(rating) OVER (PARTITION BY movie_id) AS movie_avg
FROM ratings
