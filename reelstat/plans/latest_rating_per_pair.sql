-- The last rating row of each (user, movie).
SELECT user_id, movie_id, rating, rated_at, received_at FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id, movie_id
        ORDER BY rated_at DESC NULLS LAST, received_at DESC, rating DESC NULLS LAST) AS rn
    FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
) WHERE rn = 1
