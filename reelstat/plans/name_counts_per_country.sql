-- Registrations and distinct names per normalised country.
WITH n AS (
    SELECT NULLIF(lower(nfc_normalize(trim(country))), '') AS country_key,
           NULLIF(lower(nfc_normalize(trim(name))), '') AS name_key
    FROM baby_names
)
SELECT country_key, COUNT(*) AS registrations, COUNT(DISTINCT name_key) AS distinct_names
FROM n WHERE country_key IS NOT NULL GROUP BY country_key
