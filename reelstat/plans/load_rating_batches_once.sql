-- Each (file, line number) of the ratings files once, from its first landing.
WITH l AS (
    SELECT line_id, file_name, line_no,
           string_split(regexp_replace(line, '\r$', ''), '::') AS f
    FROM landing_lines
    WHERE starts_with(file_name, 'ratings_') AND regexp_replace(line, '\r$', '') <> ''
    QUALIFY ROW_NUMBER() OVER (PARTITION BY file_name, line_no ORDER BY line_id) = 1
)
SELECT file_name, line_no,
    CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS user_id,
    CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS movie_id,
    CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS rating,
    CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS rated_at
FROM l
