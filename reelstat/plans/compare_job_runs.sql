-- Rows that the ratings job's datasets keep, lose and gain with the ratings received from 2024 on.
WITH old AS (SELECT * FROM ratings WHERE received_at < TIMESTAMPTZ '2024-01-01 00:00:00+00'),
s1 AS (SELECT movie_id, min(rating) AS a, max(rating) AS b, avg(rating) AS c FROM old GROUP BY movie_id),
s2 AS (SELECT movie_id, min(rating) AS a, max(rating) AS b, avg(rating) AS c FROM ratings GROUP BY movie_id),
m1 AS (SELECT movie_id, title, genres, a, b, c FROM movies LEFT JOIN s1 USING (movie_id)),
m2 AS (SELECT movie_id, title, genres, a, b, c FROM movies LEFT JOIN s2 USING (movie_id)),
r1 AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rating DESC NULLS LAST, movie_id NULLS LAST) AS n FROM old),
r2 AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rating DESC NULLS LAST, movie_id NULLS LAST) AS n FROM ratings),
t1 AS (SELECT user_id, movie_id, title, rating, n FROM r1 JOIN movies USING (movie_id) WHERE n <= 3),
t2 AS (SELECT user_id, movie_id, title, rating, n FROM r2 JOIN movies USING (movie_id) WHERE n <= 3)
SELECT 'ori_movies' AS dataset, unnest(['csv', 'parquet', 'orc']) AS format, (SELECT count(*) FROM movies) AS unchanged_rows,
       0::BIGINT AS removed_rows, 0::BIGINT AS added_rows
UNION ALL SELECT 'ori_users', 'parquet', (SELECT count(*) FROM users), 0, 0
UNION ALL SELECT 'ori_ratings', 'parquet', (SELECT count(*) FROM old), 0, (SELECT count(*) FROM ratings) - (SELECT count(*) FROM old)
UNION ALL SELECT 'movies_stats', 'parquet', (SELECT count(*) FROM (FROM m1 INTERSECT ALL FROM m2)),
       (SELECT count(*) FROM (FROM m1 EXCEPT ALL FROM m2)), (SELECT count(*) FROM (FROM m2 EXCEPT ALL FROM m1))
UNION ALL SELECT 'user_top_movies', 'parquet', (SELECT count(*) FROM (FROM t1 INTERSECT ALL FROM t2)),
       (SELECT count(*) FROM (FROM t1 EXCEPT ALL FROM t2)), (SELECT count(*) FROM (FROM t2 EXCEPT ALL FROM t1))
