-- Ratings rows occurring more than once.
SELECT user_id, movie_id, rating, rated_at, received_at, COUNT(*) AS copies
FROM ratings GROUP BY ALL HAVING COUNT(*) > 1
