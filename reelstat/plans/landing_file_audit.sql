-- Landings, gaps and damaged lines of each landed file.
WITH l AS (
    SELECT *, split_part(file_name, '_', 1) AS kind, regexp_replace(line, '\r$', '') AS t FROM landing_lines
    WHERE regexp_matches(file_name, '^(movies|ratings|users|names)_')
), s AS (
    SELECT *, line <> '' AND NOT (kind = 'names' AND line_no = 1) AS is_data,
           CASE WHEN kind = 'names' THEN list_transform(string_split(t, ','), lambda x: trim(x, ' ' || chr(13)))
                ELSE string_split(t, '::') END AS f
    FROM l
), d AS (
    SELECT *, is_data AND (
        len(f) <> CASE kind WHEN 'movies' THEN 3 WHEN 'users' THEN 5 ELSE 4 END
        OR len(list_filter(CASE kind WHEN 'movies' THEN [f[1]] WHEN 'ratings' THEN [f[1], f[2], f[4]]
                                WHEN 'users' THEN [f[1]] ELSE [f[1], f[4]] END,
                           lambda x: x <> '' AND (NOT regexp_full_match(x, '[+-]?[0-9]+') OR TRY_CAST(x AS BIGINT) IS NULL))) > 0
        OR len(list_filter(CASE kind WHEN 'ratings' THEN [f[3]] WHEN 'users' THEN [f[3], f[4]] ELSE [] END,
                           lambda x: x <> '' AND (NOT regexp_full_match(x, '[+-]?[0-9]+') OR TRY_CAST(x AS INTEGER) IS NULL))) > 0
    ) AS is_damaged
    FROM s
), n AS (SELECT file_name, line_no, count(*) AS copies FROM l GROUP BY ALL)
SELECT file_name, kind, (SELECT max(copies) FROM n WHERE n.file_name = d.file_name) AS landings,
       (max(line_no) - count(DISTINCT line_no))::BIGINT AS missing_lines,
       count(*) FILTER (is_data) AS data_lines, count(*) FILTER (is_damaged) AS damaged_lines
FROM d GROUP BY file_name, kind
