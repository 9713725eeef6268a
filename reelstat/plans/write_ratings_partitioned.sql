-- Ratings with the UTC year and zero-padded month of the rated time.
SELECT user_id, movie_id, rating, rated_at, received_at,
       CAST(year(make_timestamp(rated_at * 1000000)) AS INTEGER) AS rated_year,
       strftime(make_timestamp(rated_at * 1000000), '%m') AS rated_month
FROM ratings
