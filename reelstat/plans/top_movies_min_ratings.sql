-- The twenty best mean ratings among movies with at least fifty ratings.
SELECT movie_id, rating_count, avg_rating,
       CAST(ROW_NUMBER() OVER (ORDER BY avg_rating DESC, rating_count DESC, movie_id) AS INTEGER)
           AS rank
FROM (
    SELECT movie_id, COUNT(*) AS rating_count, AVG(rating) AS avg_rating
    FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL
    GROUP BY movie_id HAVING COUNT(*) >= 50
) QUALIFY rank <= 20
