-- Rating rows and their mean by year of rating, release year and rater's gender, each null where unknown.
WITH listed AS (
    SELECT movie_id, regexp_replace(title, '\s+$', '') AS t,
           row_number() OVER (PARTITION BY movie_id ORDER BY title NULLS LAST, genres NULLS LAST) AS n
    FROM movies WHERE movie_id IS NOT NULL),
m AS (
    SELECT movie_id, CASE WHEN regexp_matches(t, '\([0-9]{4}\)$')
                          THEN CAST(regexp_extract(t, '\(([0-9]{4})\)$', 1) AS INTEGER) END AS release_year
    FROM listed WHERE n = 1),
u AS (SELECT DISTINCT user_id, CASE WHEN upper(trim(gender)) IN ('M', 'F') THEN upper(trim(gender)) END AS gender FROM users)
SELECT CAST(year(to_timestamp(rated_at) AT TIME ZONE 'UTC') AS INTEGER) AS rated_year, release_year, gender,
       count(*) AS rating_rows, avg(rating) AS avg_rating
FROM ratings LEFT JOIN m USING (movie_id) LEFT JOIN u USING (user_id)
GROUP BY ALL
