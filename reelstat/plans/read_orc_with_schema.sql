-- Register columns selected and reordered.
SELECT user_id, zip_code, age FROM users
