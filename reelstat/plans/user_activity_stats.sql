-- Per-rater activity.
SELECT user_id, COUNT(*) AS rating_rows, COUNT(DISTINCT movie_id) AS distinct_movies,
       AVG(rating) AS avg_rating, MIN(rated_at) AS first_rated_at,
       MAX(rated_at) AS last_rated_at
FROM ratings WHERE user_id IS NOT NULL GROUP BY user_id
