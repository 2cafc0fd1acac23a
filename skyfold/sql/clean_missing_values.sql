WITH
airports_c_t AS (
  SELECT
    regexp_replace("iata_code", '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS "iata_code",
    regexp_replace("airport", '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS "airport",
    regexp_replace("city", '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS "city",
    regexp_replace("country", '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS "country",
    regexp_replace("continent", '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS "continent",
    regexp_replace("timezone", '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS "timezone",
    "latitude",
    "longitude",
    "airport_tax"
  FROM airports
),
airports_c_n AS (
  SELECT
    CASE WHEN upper("iata_code") IN ('', 'NA', 'N/A', 'NULL', 'NONE', 'NAN') THEN NULL ELSE "iata_code" END AS "iata_code",
    CASE WHEN upper("airport") IN ('', 'NA', 'N/A', 'NULL', 'NONE', 'NAN') THEN NULL ELSE "airport" END AS "airport",
    CASE WHEN upper("city") IN ('', 'NA', 'N/A', 'NULL', 'NONE', 'NAN') THEN NULL ELSE "city" END AS "city",
    CASE WHEN upper("country") IN ('', 'NA', 'N/A', 'NULL', 'NONE', 'NAN') THEN NULL ELSE "country" END AS "country",
    CASE WHEN upper("continent") IN ('', 'NA', 'N/A', 'NULL', 'NONE', 'NAN') THEN NULL ELSE "continent" END AS "continent",
    CASE WHEN upper("timezone") IN ('', 'NA', 'N/A', 'NULL', 'NONE', 'NAN') THEN NULL ELSE "timezone" END AS "timezone",
    "latitude",
    "longitude",
    "airport_tax"
  FROM airports_c_t
),
airports_c AS (
  SELECT 
    "iata_code",
    "airport",
    "city",
    "country",
    "continent",
    "timezone",
    "latitude",
    "longitude",
    "airport_tax"
  FROM airports_c_n
)
SELECT * FROM airports_c
