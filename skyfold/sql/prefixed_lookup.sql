WITH
flights_clean_t AS (
  SELECT
    regexp_replace("flight_id", '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS "flight_id",
    "flight_leg",
    regexp_replace("frequency", '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS "frequency",
    regexp_replace("route_code", '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS "route_code",
    "departure",
    "arrival",
    regexp_replace("airplane", '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS "airplane",
    "price_economy",
    "price_premium",
    "price_business"
  FROM flights
),
flights_clean_n AS (
  SELECT
    CASE WHEN upper("flight_id") IN ('', 'NA', 'N/A', 'NULL', 'NONE', 'NAN') THEN NULL ELSE "flight_id" END AS "flight_id",
    "flight_leg",
    CASE WHEN upper("frequency") IN ('', 'NA', 'N/A', 'NULL', 'NONE', 'NAN') THEN NULL ELSE "frequency" END AS "frequency",
    CASE WHEN upper("route_code") IN ('', 'NA', 'N/A', 'NULL', 'NONE', 'NAN') THEN NULL ELSE "route_code" END AS "route_code",
    "departure",
    "arrival",
    CASE WHEN upper("airplane") IN ('', 'NA', 'N/A', 'NULL', 'NONE', 'NAN') THEN NULL ELSE "airplane" END AS "airplane",
    "price_economy",
    "price_premium",
    "price_business"
  FROM flights_clean_t
),
flights_clean AS (
  SELECT DISTINCT 
    "flight_id",
    "flight_leg",
    "frequency",
    "route_code",
    "departure",
    "arrival",
    "airplane",
    "price_economy",
    "price_premium",
    "price_business"
  FROM flights_clean_n
),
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
SELECT f.*,
  a."aircraft_registration" AS "airplane_aircraft_registration",
  a."model" AS "airplane_model",
  a."seats_business" AS "airplane_seats_business",
  a."seats_premium" AS "airplane_seats_premium",
  a."seats_economy" AS "airplane_seats_economy",
  a."crew_members" AS "airplane_crew_members",
  a."build_date" AS "airplane_build_date",
  a."maintenance_last_acheck" AS "airplane_maintenance_last_acheck",
  a."maintenance_last_bcheck" AS "airplane_maintenance_last_bcheck",
  a."fuel_gallons_hour" AS "airplane_fuel_gallons_hour",
  a."maintenance_takeoffs" AS "airplane_maintenance_takeoffs",
  a."maintenance_flight_hours" AS "airplane_maintenance_flight_hours",
  a."total_flight_distance" AS "airplane_total_flight_distance"
FROM flights_clean f LEFT JOIN airplanes_clean a ON f.airplane = a.aircraft_registration
