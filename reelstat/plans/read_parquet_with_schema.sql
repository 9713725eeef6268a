-- Ratings columns selected and reordered.
SELECT movie_id, user_id, rating FROM ratings
