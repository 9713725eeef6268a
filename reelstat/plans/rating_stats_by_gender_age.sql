-- Ratings by normalised gender and ten-year age band.
WITH u AS (
    SELECT DISTINCT user_id,
        CASE WHEN upper(trim(gender)) IN ('M', 'F') THEN upper(trim(gender)) ELSE 'unknown' END
            AS gender,
        CASE WHEN age BETWEEN 1 AND 120 THEN CAST(floor(age / 10) * 10 AS INTEGER) END AS age_band
    FROM users
)
SELECT u.gender, u.age_band, COUNT(*) AS rating_count,
       COUNT(DISTINCT r.user_id) AS rater_count, AVG(r.rating) AS avg_rating
FROM ratings r JOIN u ON r.user_id = u.user_id
WHERE r.rating IS NOT NULL
GROUP BY u.gender, u.age_band
