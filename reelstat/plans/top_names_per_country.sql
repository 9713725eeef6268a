-- The ten most registered normalised names per country.
WITH n AS (
    SELECT NULLIF(lower(nfc_normalize(trim(country))), '') AS country_key,
           NULLIF(lower(nfc_normalize(trim(name))), '') AS name_key
    FROM baby_names
), c AS (
    SELECT country_key, name_key, COUNT(*) AS registrations FROM n
    WHERE country_key IS NOT NULL AND name_key IS NOT NULL GROUP BY 1, 2
)
SELECT country_key, name_key, registrations,
       CAST(ROW_NUMBER() OVER (PARTITION BY country_key
            ORDER BY registrations DESC, name_key COLLATE "C") AS INTEGER) AS rank
FROM c QUALIFY rank <= 10
