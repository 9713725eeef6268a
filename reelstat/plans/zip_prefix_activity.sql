-- Registered raters and their rating rows per three-digit postal area.
WITH a AS (
    SELECT DISTINCT user_id, substr(trim(zip_code), 1, 3) AS zip3 FROM users
    WHERE regexp_matches(substr(trim(zip_code), 1, 3), '^[0-9]{3}$')
), c AS (
    SELECT user_id, COUNT(*) AS n FROM ratings WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT a.zip3, COUNT(DISTINCT a.user_id) AS users,
       CAST(COALESCE(SUM(c.n), 0) AS BIGINT) AS rating_rows
FROM a LEFT JOIN c ON a.user_id = c.user_id GROUP BY a.zip3
