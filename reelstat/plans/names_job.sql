-- Name data lines: every non-empty line but each file's header.
SELECT COUNT(*) AS row_count FROM landing_lines
WHERE starts_with(file_name, 'names_') AND line_no <> 1
  AND regexp_replace(line, '\r$', '') <> ''
