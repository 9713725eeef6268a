-- Valid ratings with the number and mean of their user's and movie's ratings known before they were made.
WITH r AS (
    SELECT user_id, movie_id, rated_at, rating, greatest(rated_at, floor(epoch(received_at))::BIGINT) AS known_at
    FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rated_at IS NOT NULL AND rating BETWEEN 1 AND 5),
u AS (SELECT DISTINCT user_id, known_at, count(*) OVER w AS n, avg(rating) OVER w AS mean
      FROM r WINDOW w AS (PARTITION BY user_id ORDER BY known_at)),
m AS (SELECT DISTINCT movie_id, known_at, count(*) OVER w AS n, avg(rating) OVER w AS mean
      FROM r WINDOW w AS (PARTITION BY movie_id ORDER BY known_at))
SELECT r.user_id, r.movie_id, r.rated_at, r.rating,
       coalesce(u.n, 0) AS user_ratings, u.mean AS user_avg, coalesce(m.n, 0) AS movie_ratings, m.mean AS movie_avg
FROM r
ASOF LEFT JOIN u ON r.user_id = u.user_id AND r.rated_at > u.known_at
ASOF LEFT JOIN m ON r.movie_id = m.movie_id AND r.rated_at > m.known_at
