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
),
airports_clean_t AS (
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
airports_clean_n AS (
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
  FROM airports_clean_t
),
airports_clean AS (
  SELECT DISTINCT 
    "iata_code",
    "airport",
    "city",
    "country",
    "continent",
    "timezone",
    "latitude",
    "longitude",
    "airport_tax"
  FROM airports_clean_n
),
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
),
routes_clean_t AS (
  SELECT
    regexp_replace("route_code", '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS "route_code",
    regexp_replace("origin", '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS "origin",
    regexp_replace("destination", '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS "destination",
    regexp_replace("parent_route", '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS "parent_route",
    "leg_number",
    "distance",
    "flight_minutes"
  FROM routes
),
routes_clean_n AS (
  SELECT
    CASE WHEN upper("route_code") IN ('', 'NA', 'N/A', 'NULL', 'NONE', 'NAN') THEN NULL ELSE "route_code" END AS "route_code",
    CASE WHEN upper("origin") IN ('', 'NA', 'N/A', 'NULL', 'NONE', 'NAN') THEN NULL ELSE "origin" END AS "origin",
    CASE WHEN upper("destination") IN ('', 'NA', 'N/A', 'NULL', 'NONE', 'NAN') THEN NULL ELSE "destination" END AS "destination",
    CASE WHEN upper("parent_route") IN ('', 'NA', 'N/A', 'NULL', 'NONE', 'NAN') THEN NULL ELSE "parent_route" END AS "parent_route",
    "leg_number",
    "distance",
    "flight_minutes"
  FROM routes_clean_t
),
routes_clean AS (
  SELECT DISTINCT 
    "route_code",
    "origin",
    "destination",
    "parent_route",
    "leg_number",
    "distance",
    "flight_minutes"
  FROM routes_clean_n
),
tickets_clean_t AS (
  SELECT
    "ticket_id",
    "passenger_id",
    regexp_replace("flight_id", '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS "flight_id",
    regexp_replace("route_code", '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS "route_code",
    regexp_replace("departure", '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS "departure",
    regexp_replace("class", '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS "class",
    regexp_replace("seat", '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS "seat",
    "price",
    "airport_tax",
    "local_tax",
    "total_amount"
  FROM tickets
),
tickets_clean_n AS (
  SELECT
    "ticket_id",
    "passenger_id",
    CASE WHEN upper("flight_id") IN ('', 'NA', 'N/A', 'NULL', 'NONE', 'NAN') THEN NULL ELSE "flight_id" END AS "flight_id",
    CASE WHEN upper("route_code") IN ('', 'NA', 'N/A', 'NULL', 'NONE', 'NAN') THEN NULL ELSE "route_code" END AS "route_code",
    CASE WHEN upper("departure") IN ('', 'NA', 'N/A', 'NULL', 'NONE', 'NAN') THEN NULL ELSE "departure" END AS "departure",
    CASE WHEN upper("class") IN ('', 'NA', 'N/A', 'NULL', 'NONE', 'NAN') THEN NULL ELSE "class" END AS "class",
    CASE WHEN upper("seat") IN ('', 'NA', 'N/A', 'NULL', 'NONE', 'NAN') THEN NULL ELSE "seat" END AS "seat",
    "price",
    "airport_tax",
    "local_tax",
    "total_amount"
  FROM tickets_clean_t
),
tickets_clean AS (
  SELECT DISTINCT 
    "ticket_id",
    "passenger_id",
    "flight_id",
    "route_code",
    CASE WHEN regexp_full_match("departure", '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}([.][0-9]+)?') THEN TRY_CAST("departure" AS TIMESTAMP) END AS "departure",
    "class",
    "seat",
    "price",
    "airport_tax",
    "local_tax",
    "total_amount"
  FROM tickets_clean_n
)
SELECT 'airplanes' AS "table", count(*) AS rows, CAST(17 AS BIGINT) AS columns FROM airplanes_clean
UNION ALL
SELECT 'airports' AS "table", count(*) AS rows, CAST(12 AS BIGINT) AS columns FROM airports_clean
UNION ALL
SELECT 'flights' AS "table", count(*) AS rows, CAST(17 AS BIGINT) AS columns FROM flights_clean
UNION ALL
SELECT 'passengers' AS "table", count(*) AS rows, CAST(10 AS BIGINT) AS columns FROM passengers_clean
UNION ALL
SELECT 'routes' AS "table", count(*) AS rows, CAST(11 AS BIGINT) AS columns FROM routes_clean
UNION ALL
SELECT 'tickets' AS "table", count(*) AS rows, CAST(11 AS BIGINT) AS columns FROM tickets_clean
