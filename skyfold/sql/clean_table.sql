WITH
airplanes_clean_t AS (
  SELECT
    regexp_replace("aircraft_registration", '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS "aircraft_registration",
    regexp_replace("model", '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS "model",
    "seats_business",
    "seats_premium",
    "seats_economy",
    "crew_members",
    regexp_replace("build_date", '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS "build_date",
    "maintenance_last_acheck",
    "maintenance_last_bcheck",
    "fuel_gallons_hour",
    "maintenance_takeoffs",
    "maintenance_flight_hours",
    "total_flight_distance"
  FROM airplanes
),
airplanes_clean_n AS (
  SELECT
    CASE WHEN upper("aircraft_registration") IN ('', 'NA', 'N/A', 'NULL', 'NONE', 'NAN') THEN NULL ELSE "aircraft_registration" END AS "aircraft_registration",
    CASE WHEN upper("model") IN ('', 'NA', 'N/A', 'NULL', 'NONE', 'NAN') THEN NULL ELSE "model" END AS "model",
    "seats_business",
    "seats_premium",
    "seats_economy",
    "crew_members",
    CASE WHEN upper("build_date") IN ('', 'NA', 'N/A', 'NULL', 'NONE', 'NAN') THEN NULL ELSE "build_date" END AS "build_date",
    "maintenance_last_acheck",
    "maintenance_last_bcheck",
    "fuel_gallons_hour",
    "maintenance_takeoffs",
    "maintenance_flight_hours",
    "total_flight_distance"
  FROM airplanes_clean_t
),
airplanes_clean AS (
  SELECT DISTINCT 
    "aircraft_registration",
    "model",
    "seats_business",
    "seats_premium",
    "seats_economy",
    "crew_members",
    CASE WHEN regexp_full_match("build_date", '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime("build_date", '%Y-%m-%d') AS DATE) END AS "build_date",
    "maintenance_last_acheck",
    "maintenance_last_bcheck",
    "fuel_gallons_hour",
    "maintenance_takeoffs",
    "maintenance_flight_hours",
    "total_flight_distance"
  FROM airplanes_clean_n
)
SELECT * FROM airplanes_clean
