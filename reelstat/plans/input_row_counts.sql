-- Rows per input table.
SELECT 'movies' AS table_name, COUNT(*) AS row_count FROM movies
UNION ALL SELECT 'ratings', COUNT(*) FROM ratings
UNION ALL SELECT 'users', COUNT(*) FROM users
UNION ALL SELECT 'baby_names', COUNT(*) FROM baby_names
UNION ALL SELECT 'landing_lines', COUNT(*) FROM landing_lines
