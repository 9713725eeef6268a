-- The ten movies with the most rating rows.
SELECT movie_id, rating_rows,
       CAST(ROW_NUMBER() OVER (ORDER BY rating_rows DESC, movie_id) AS INTEGER) AS rank
FROM (SELECT movie_id, COUNT(*) AS rating_rows FROM ratings
      WHERE movie_id IS NOT NULL GROUP BY movie_id)
QUALIFY rank <= 10
