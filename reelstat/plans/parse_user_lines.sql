-- Landed register lines split at '::' into typed fields by position.
WITH l AS (
    SELECT line_id, string_split(regexp_replace(line, '\r$', ''), '::') AS f
    FROM landing_lines
    WHERE starts_with(file_name, 'users_') AND regexp_replace(line, '\r$', '') <> ''
)
SELECT line_id,
    CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS user_id,
    NULLIF(f[2], '') AS gender,
    CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS age,
    CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS occupation,
    NULLIF(f[5], '') AS zip_code
FROM l
