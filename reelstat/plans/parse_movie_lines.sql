-- Landed catalogue lines split at '::' into typed fields by position.
WITH l AS (
    SELECT line_id, string_split(regexp_replace(line, '\r$', ''), '::') AS f
    FROM landing_lines
    WHERE starts_with(file_name, 'movies_') AND regexp_replace(line, '\r$', '') <> ''
)
SELECT line_id,
    CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS movie_id,
    NULLIF(f[2], '') AS title, NULLIF(f[3], '') AS genres
FROM l
