-- Ratings rows whose user id is missing from the register.
SELECT user_id, movie_id, rating, rated_at, received_at FROM ratings r
WHERE user_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = r.user_id)
