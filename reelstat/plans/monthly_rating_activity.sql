-- Activity per UTC calendar month.
SELECT strftime(make_timestamp(rated_at * 1000000), '%Y-%m') AS month,
       COUNT(*) AS rating_rows, COUNT(DISTINCT user_id) AS active_users,
       COUNT(DISTINCT movie_id) AS rated_movies, AVG(rating) AS avg_rating
FROM ratings WHERE rated_at IS NOT NULL GROUP BY 1
