-- Bare title and release year from a trailing "(YYYY)".
WITH t AS (SELECT movie_id, title, regexp_replace(title, '\s+$', '') AS t FROM movies)
SELECT movie_id, title,
       CASE WHEN regexp_matches(t, '\([0-9]{4}\)$')
            THEN regexp_replace(regexp_extract(t, '^(.*)\([0-9]{4}\)$', 1), '\s+$', '')
            ELSE t END AS title_name,
       CASE WHEN regexp_matches(t, '\([0-9]{4}\)$')
            THEN CAST(regexp_extract(t, '\(([0-9]{4})\)$', 1) AS INTEGER) END AS release_year
FROM t
