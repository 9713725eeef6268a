-- Top ten movies in every seven-day window starting at a UTC midnight.
WITH d AS (
    SELECT (rated_at // 86400) * 86400 AS day, movie_id, COUNT(*) AS n
    FROM ratings WHERE movie_id IS NOT NULL AND rated_at IS NOT NULL GROUP BY 1, 2
), w AS (
    SELECT day - k * 86400 AS window_start, movie_id, SUM(n) AS rating_rows
    FROM d, range(0, 7) t(k) GROUP BY 1, 2
)
SELECT CAST(window_start AS BIGINT) AS window_start,
       CAST(ROW_NUMBER() OVER (PARTITION BY window_start
            ORDER BY rating_rows DESC, movie_id) AS INTEGER) AS rank,
       movie_id, CAST(rating_rows AS BIGINT) AS rating_rows
FROM w QUALIFY rank <= 10
