-- Per-movie statistics over each user's latest rating when it is valid.
SELECT movie_id, COUNT(*) AS rating_count, MIN(rating) AS min_rating,
       MAX(rating) AS max_rating, AVG(rating) AS avg_rating
FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id, movie_id
        ORDER BY rated_at DESC NULLS LAST, received_at DESC, rating DESC NULLS LAST) AS rn
    FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
) WHERE rn = 1 AND rating BETWEEN 1 AND 5
GROUP BY movie_id
