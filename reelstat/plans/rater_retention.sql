-- Raters by their first month and the months since in which they rate.
WITH m AS (
    SELECT DISTINCT user_id, date_trunc('month', make_timestamp(rated_at * 1000000)) AS m
    FROM ratings WHERE user_id IS NOT NULL AND rated_at IS NOT NULL
), f AS (SELECT user_id, m, min(m) OVER (PARTITION BY user_id) AS f FROM m),
c AS (SELECT f, count(DISTINCT user_id) AS n FROM f GROUP BY f)
SELECT strftime(f, '%Y-%m') AS first_month, date_diff('month', f, m)::INTEGER AS months_since,
       any_value(n) AS cohort_users, count(*) AS active_users, count(*) / any_value(n) AS active_share
FROM f JOIN c USING (f) GROUP BY f, m
