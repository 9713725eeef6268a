-- Sessions split at gaps of more than thirty minutes.
WITH g AS (
    SELECT user_id, movie_id, rated_at,
           CASE WHEN LAG(rated_at) OVER w IS NULL OR rated_at - LAG(rated_at) OVER w > 1800
                THEN 1 ELSE 0 END AS new_session
    FROM ratings WHERE user_id IS NOT NULL AND rated_at IS NOT NULL
    WINDOW w AS (PARTITION BY user_id ORDER BY rated_at)
), s AS (
    SELECT *, SUM(new_session) OVER (PARTITION BY user_id ORDER BY rated_at, new_session DESC
                                     ROWS UNBOUNDED PRECEDING) AS sid
    FROM g
)
SELECT user_id, MIN(rated_at) AS session_start, MAX(rated_at) AS session_end,
       COUNT(*) AS rating_rows, COUNT(DISTINCT movie_id) AS distinct_movies
FROM s GROUP BY user_id, sid
