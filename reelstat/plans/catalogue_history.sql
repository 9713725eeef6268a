-- Versions of each movie's title and genres in the order of the landed lines.
WITH l AS (
    SELECT file_name, line_no, string_split(regexp_replace(arg_min(line, line_id), '\r$', ''), '::') AS f
    FROM landing_lines WHERE starts_with(file_name, 'movies_') GROUP BY file_name, line_no
), m AS (
    SELECT CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS movie_id,
           NULLIF(f[2], '') AS title, NULLIF(f[3], '') AS genres, file_name, line_no
    FROM l
), c AS (
    SELECT *, row_number() OVER w = 1 OR title IS DISTINCT FROM lag(title) OVER w
              OR genres IS DISTINCT FROM lag(genres) OVER w AS starts
    FROM m WHERE movie_id IS NOT NULL WINDOW w AS (PARTITION BY movie_id ORDER BY file_name, line_no)
)
SELECT movie_id, CAST(row_number() OVER w AS INTEGER) AS version, title, genres, file_name AS from_file, line_no AS from_line,
       lead(line_no) OVER w IS NULL AS is_current
FROM c WHERE starts WINDOW w AS (PARTITION BY movie_id ORDER BY file_name, line_no)
