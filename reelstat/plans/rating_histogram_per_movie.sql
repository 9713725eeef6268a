-- Rows per star value per movie.
SELECT movie_id,
       COUNT(*) FILTER (WHERE rating = 1) AS stars_1,
       COUNT(*) FILTER (WHERE rating = 2) AS stars_2,
       COUNT(*) FILTER (WHERE rating = 3) AS stars_3,
       COUNT(*) FILTER (WHERE rating = 4) AS stars_4,
       COUNT(*) FILTER (WHERE rating = 5) AS stars_5,
       COUNT(*) FILTER (WHERE rating IS NOT NULL AND rating NOT BETWEEN 1 AND 5) AS stars_other,
       COUNT(*) FILTER (WHERE rating IS NULL) AS stars_null
FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id
