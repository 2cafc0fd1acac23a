WITH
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
flights_e AS (
  SELECT *,
    CAST(departure AS DATE) AS departure_date,
    CAST(year(departure) AS INTEGER) AS departure_year,
    CAST(month(departure) AS INTEGER) AS departure_month,
    CAST(isodow(departure) AS INTEGER) AS departure_weekday,
    CAST(hour(departure) AS INTEGER) AS departure_hour,
    isodow(departure) >= 6 AS is_weekend,
    CAST(date_sub('minute', departure, arrival) AS BIGINT) AS scheduled_duration_minutes
  FROM flights_clean
),
routes_e AS (
  SELECT *,
    CASE WHEN distance < 1500 THEN 'short' WHEN distance < 4000 THEN 'medium'
         WHEN distance < 8000 THEN 'long' ELSE 'very long' END AS distance_band,
    flight_minutes / 60.0 AS flight_hours,
    CASE WHEN flight_minutes > 0 THEN round_even(distance / (flight_minutes / 60.0) * 10, 0) / 10 END AS average_speed,
    parent_route IS NOT NULL AS has_parent_route
  FROM routes_clean
),
airplanes_e AS (
  SELECT *,
    CAST(coalesce(seats_business, 0) + coalesce(seats_premium, 0) + coalesce(seats_economy, 0) AS BIGINT) AS total_seats,
    coalesce(seats_business, 0) > 0 AS has_business_class,
    coalesce(seats_premium, 0) > 0 AS has_premium_class,
    CASE WHEN contains(upper(model), 'AIRBUS') THEN 'Airbus' WHEN contains(upper(model), 'BOEING') THEN 'Boeing'
         ELSE 'Other' END AS model_family
  FROM airplanes_clean
),
airports_e AS (
  SELECT *,
    city || ' (' || iata_code || ')' AS airport_label,
    latitude IS NOT NULL AND longitude IS NOT NULL AS has_coordinates,
    CASE WHEN airport_tax < 20 THEN 'low' WHEN airport_tax < 50 THEN 'medium' ELSE 'high' END AS airport_tax_band
  FROM airports_clean
),
master AS (
  SELECT
    f."flight_id",
    f."flight_leg",
    f."frequency",
    f."route_code",
    f."departure",
    f."arrival",
    f."airplane",
    f."price_economy",
    f."price_premium",
    f."price_business",
    f."departure_date",
    f."departure_year",
    f."departure_month",
    f."departure_weekday",
    f."departure_hour",
    f."is_weekend",
    f."scheduled_duration_minutes",
    r."route_code" AS "route_route_code",
    r."origin" AS "route_origin",
    r."destination" AS "route_destination",
    r."parent_route" AS "route_parent_route",
    r."leg_number" AS "route_leg_number",
    r."distance" AS "route_distance",
    r."flight_minutes" AS "route_flight_minutes",
    r."distance_band" AS "route_distance_band",
    r."flight_hours" AS "route_flight_hours",
    r."average_speed" AS "route_average_speed",
    r."has_parent_route" AS "route_has_parent_route",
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
    a."total_flight_distance" AS "airplane_total_flight_distance",
    a."total_seats" AS "airplane_total_seats",
    a."has_business_class" AS "airplane_has_business_class",
    a."has_premium_class" AS "airplane_has_premium_class",
    a."model_family" AS "airplane_model_family",
    o."iata_code" AS "origin_iata_code",
    o."airport" AS "origin_airport",
    o."city" AS "origin_city",
    o."country" AS "origin_country",
    o."continent" AS "origin_continent",
    o."timezone" AS "origin_timezone",
    o."latitude" AS "origin_latitude",
    o."longitude" AS "origin_longitude",
    o."airport_tax" AS "origin_airport_tax",
    o."airport_label" AS "origin_airport_label",
    o."has_coordinates" AS "origin_has_coordinates",
    o."airport_tax_band" AS "origin_airport_tax_band",
    d."iata_code" AS "destination_iata_code",
    d."airport" AS "destination_airport",
    d."city" AS "destination_city",
    d."country" AS "destination_country",
    d."continent" AS "destination_continent",
    d."timezone" AS "destination_timezone",
    d."latitude" AS "destination_latitude",
    d."longitude" AS "destination_longitude",
    d."airport_tax" AS "destination_airport_tax",
    d."airport_label" AS "destination_airport_label",
    d."has_coordinates" AS "destination_has_coordinates",
    d."airport_tax_band" AS "destination_airport_tax_band",
    o.country = d.country AS is_domestic_route,
    o.continent = d.continent AS is_same_continent_route
  FROM flights_e f
  LEFT JOIN routes_e r ON f.route_code = r.route_code
  LEFT JOIN airplanes_e a ON f.airplane = a.aircraft_registration
  LEFT JOIN airports_e o ON r.route_code IS NOT NULL AND r.origin = o.iata_code
  LEFT JOIN airports_e d ON r.route_code IS NOT NULL AND r.destination = d.iata_code
),
tickets_c_t AS (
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
tickets_c_n AS (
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
  FROM tickets_c_t
),
tickets_c AS (
  SELECT 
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
  FROM tickets_c_n
),
revenue_by_route AS (
  SELECT p.route_code, r.origin AS route_origin, r.destination AS route_destination, r.distance_band,
         p.n_tickets, p.total_revenue, p.avg_ticket_price
  FROM (
    SELECT route_code, count(*) AS n_tickets,
           CAST(coalesce(sum(total_amount), 0) AS DOUBLE) AS total_revenue,
           CAST(sum(price) AS DOUBLE) / count(price) AS avg_ticket_price
    FROM tickets_c GROUP BY route_code
  ) p
  LEFT JOIN routes_e r ON p.route_code = r.route_code
),
flights_by_route AS (SELECT route_code, route_origin, route_destination, count(*) AS total_flights,
       avg(route_distance) AS avg_distance_km, avg(route_flight_minutes) AS avg_duration_min
FROM master GROUP BY ALL),
flights_by_continent AS (SELECT origin_continent, count(*) AS total_flights,
       CAST(coalesce(sum(route_distance), 0) AS BIGINT) AS total_distance_km
FROM master GROUP BY origin_continent),
fleet_usage AS (SELECT airplane, airplane_model, count(*) AS total_flights,
       CAST(coalesce(sum(route_distance), 0) AS BIGINT) AS total_distance_km
FROM master GROUP BY ALL),
fleet_maintenance AS (SELECT *, CAST(2026 - year(airplane_build_date) AS INTEGER) AS aircraft_age_years
FROM (SELECT DISTINCT airplane, airplane_model, airplane_build_date, airplane_maintenance_flight_hours,
                      airplane_total_flight_distance FROM master)),
revenue_by_month AS (SELECT CAST(year(departure) AS INTEGER) AS year, CAST(month(departure) AS INTEGER) AS month,
       count(*) AS n_tickets, CAST(coalesce(sum(total_amount), 0) AS DOUBLE) AS total_revenue
FROM tickets_c GROUP BY ALL ORDER BY year NULLS FIRST, month NULLS FIRST),
revenue_by_class AS (SELECT class, count(*) AS n_tickets, CAST(coalesce(sum(total_amount), 0) AS DOUBLE) AS total_revenue,
       CAST(sum(price) AS DOUBLE) / count(price) AS avg_ticket_price
FROM tickets_c GROUP BY class ORDER BY total_revenue DESC, class NULLS FIRST)
SELECT 'airplanes_clean' AS "table", count(*) AS rows FROM airplanes_clean
UNION ALL
SELECT 'airports_clean' AS "table", count(*) AS rows FROM airports_clean
UNION ALL
SELECT 'flights_clean' AS "table", count(*) AS rows FROM flights_clean
UNION ALL
SELECT 'passengers_clean' AS "table", count(*) AS rows FROM passengers_clean
UNION ALL
SELECT 'routes_clean' AS "table", count(*) AS rows FROM routes_clean
UNION ALL
SELECT 'master', count(*) FROM master
UNION ALL
SELECT 'flights_by_route', count(*) FROM flights_by_route
UNION ALL
SELECT 'flights_by_continent', count(*) FROM flights_by_continent
UNION ALL
SELECT 'fleet_usage', count(*) FROM fleet_usage
UNION ALL
SELECT 'fleet_maintenance', count(*) FROM fleet_maintenance
UNION ALL
SELECT 'revenue_by_route', count(*) FROM revenue_by_route
UNION ALL
SELECT 'revenue_by_month', count(*) FROM revenue_by_month
UNION ALL
SELECT 'revenue_by_class', count(*) FROM revenue_by_class
