-- Ids joined over chains of equal names and years, with the ratings of all ids of a film.
WITH RECURSIVE t AS (
    SELECT DISTINCT movie_id, regexp_replace(title, '\s+$', '') AS t FROM movies WHERE movie_id IS NOT NULL
), n AS (
    SELECT movie_id, regexp_extract(t, '\(([0-9]{4})\)$', 1) AS y,
           trim(regexp_replace(replace(lower(nfc_normalize(regexp_replace(t, '\s*\([0-9]{4}\)$', ''))), '"', ''),
                               '\s+', ' ', 'g')) AS name
    FROM t
), k AS (
    SELECT DISTINCT movie_id, y, regexp_replace(name, '^(.*), the$', 'the \1') AS name
    FROM n WHERE y <> '' AND name <> ''
), e AS (SELECT DISTINCT a.movie_id AS a, b.movie_id AS b FROM k a JOIN k b USING (y, name)),
r AS (
    SELECT DISTINCT movie_id AS a, movie_id AS b FROM movies WHERE movie_id IS NOT NULL
    UNION
    SELECT r.a, e.b FROM r JOIN e ON e.a = r.b
), f AS (SELECT a AS movie_id, min(b) AS film_id FROM r GROUP BY a),
s AS (
    SELECT film_id, count(DISTINCT f.movie_id) AS film_ids, count(rating) AS rating_count, avg(rating) AS avg_rating
    FROM f LEFT JOIN ratings USING (movie_id) GROUP BY film_id
)
SELECT movie_id, film_id, film_ids, rating_count, avg_rating FROM f JOIN s USING (film_id)
