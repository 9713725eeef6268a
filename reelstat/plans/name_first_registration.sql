-- Registrations and first and last positive time per normalised name.
SELECT name_key, COUNT(*) AS registrations,
       MIN(CASE WHEN registered_at > 0 THEN registered_at END) AS first_registered_at,
       MAX(CASE WHEN registered_at > 0 THEN registered_at END) AS last_registered_at
FROM (SELECT NULLIF(lower(nfc_normalize(trim(name))), '') AS name_key, registered_at
      FROM baby_names)
WHERE name_key IS NOT NULL GROUP BY name_key
