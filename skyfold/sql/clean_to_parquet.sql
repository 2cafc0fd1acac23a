WITH
passengers_clean_t AS (
  SELECT
    "id",
    regexp_replace("firstnme", '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS "firstnme",
    regexp_replace("lastname", '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS "lastname",
    regexp_replace("gender", '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS "gender",
    regexp_replace("birth_date", '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS "birth_date",
    regexp_replace("country", '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS "country",
    regexp_replace("vipcard", '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS "vipcard"
  FROM passengers
),
passengers_clean_n AS (
  SELECT
    "id",
    CASE WHEN upper("firstnme") IN ('', 'NA', 'N/A', 'NULL', 'NONE', 'NAN') THEN NULL ELSE "firstnme" END AS "firstnme",
    CASE WHEN upper("lastname") IN ('', 'NA', 'N/A', 'NULL', 'NONE', 'NAN') THEN NULL ELSE "lastname" END AS "lastname",
    CASE WHEN upper("gender") IN ('', 'NA', 'N/A', 'NULL', 'NONE', 'NAN') THEN NULL ELSE "gender" END AS "gender",
    CASE WHEN upper("birth_date") IN ('', 'NA', 'N/A', 'NULL', 'NONE', 'NAN') THEN NULL ELSE "birth_date" END AS "birth_date",
    CASE WHEN upper("country") IN ('', 'NA', 'N/A', 'NULL', 'NONE', 'NAN') THEN NULL ELSE "country" END AS "country",
    CASE WHEN upper("vipcard") IN ('', 'NA', 'N/A', 'NULL', 'NONE', 'NAN') THEN NULL ELSE "vipcard" END AS "vipcard"
  FROM passengers_clean_t
),
passengers_clean AS (
  SELECT DISTINCT 
    "id",
    "firstnme",
    "lastname",
    "gender",
    CASE WHEN regexp_full_match("birth_date", '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime("birth_date", '%Y-%m-%d') AS DATE) END AS "birth_date",
    "country",
    "vipcard"
  FROM passengers_clean_n
)
SELECT * FROM passengers_clean
