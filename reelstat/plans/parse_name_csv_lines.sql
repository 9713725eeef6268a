-- Landed name lines (header skipped) split at commas, fields trimmed.
WITH l AS (
    SELECT line_id, list_transform(string_split(regexp_replace(line, '\r$', ''), ','),
                                   lambda x: NULLIF(trim(x, ' ' || chr(13)), '')) AS f
    FROM landing_lines
    WHERE starts_with(file_name, 'names_') AND line_no <> 1
      AND regexp_replace(line, '\r$', '') <> ''
)
SELECT line_id,
    CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS name_id,
    f[2] AS name, f[3] AS country,
    CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END
        AS registered_at
FROM l
