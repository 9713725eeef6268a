-- Ratings of July 2023 UTC.
SELECT user_id, movie_id, rating, rated_at, received_at FROM ratings
WHERE rated_at >= 1688169600 AND rated_at < 1690848000
