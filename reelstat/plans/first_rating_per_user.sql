-- Each rater's first row.
SELECT user_id, movie_id, rating, rated_at, received_at FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id
        ORDER BY rated_at ASC NULLS LAST, received_at ASC, movie_id ASC NULLS LAST,
                 rating DESC NULLS LAST) AS rn
    FROM ratings
) WHERE rn = 1
