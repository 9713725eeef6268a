-- One standardised row per user.
SELECT DISTINCT user_id,
    CASE WHEN upper(trim(gender)) IN ('M', 'F') THEN upper(trim(gender)) END AS gender,
    CASE WHEN age BETWEEN 1 AND 120 THEN age END AS age,
    occupation,
    CASE WHEN regexp_matches(trim(zip_code), '^[0-9]{5}') THEN substr(trim(zip_code), 1, 5) END
        AS zip5
FROM users
