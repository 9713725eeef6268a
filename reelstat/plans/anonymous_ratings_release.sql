-- Groups of at least five users with equal gender, age band and area, the area as fine as possible.
WITH u AS (
    SELECT DISTINCT user_id,
        CASE WHEN upper(trim(gender)) IN ('M', 'F') THEN upper(trim(gender)) END AS gender,
        CASE WHEN age BETWEEN 1 AND 120 THEN age // 10 * 10 END::INTEGER AS age_band,
        CASE WHEN regexp_matches(trim(zip_code), '^[0-9]{5}') THEN trim(zip_code) END AS zip
    FROM users),
g3 AS (SELECT *, zip IS NOT NULL AND count(*) OVER (PARTITION BY gender, age_band, zip[:3]) >= 5 AS yes FROM u),
g2 AS (SELECT * EXCLUDE yes, zip IS NOT NULL AND count(*) OVER (PARTITION BY gender, age_band, zip[:2]) >= 5 AS yes FROM g3 WHERE NOT yes),
g1 AS (SELECT * EXCLUDE yes, zip IS NOT NULL AND count(*) OVER (PARTITION BY gender, age_band, zip[:1]) >= 5 AS yes FROM g2 WHERE NOT yes),
g0 AS (SELECT * EXCLUDE yes, count(*) OVER (PARTITION BY gender, age_band) >= 5 AS yes FROM g1 WHERE NOT yes),
released AS (
    SELECT user_id, gender, age_band, zip[:3] AS area FROM g3 WHERE yes
    UNION ALL SELECT user_id, gender, age_band, zip[:2] FROM g2 WHERE yes
    UNION ALL SELECT user_id, gender, age_band, zip[:1] FROM g1 WHERE yes
    UNION ALL SELECT user_id, gender, age_band, NULL FROM g0 WHERE yes),
n AS (SELECT user_id, count(*) AS n FROM ratings GROUP BY user_id)
SELECT gender, age_band, area, count(*) AS users, coalesce(sum(n), 0)::BIGINT AS rating_rows
FROM released LEFT JOIN n USING (user_id)
GROUP BY ALL
