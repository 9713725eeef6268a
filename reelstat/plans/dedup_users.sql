-- Distinct register rows.
SELECT DISTINCT user_id, gender, age, occupation, zip_code FROM users
