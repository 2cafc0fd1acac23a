SELECT *, null_count + blank_string_count AS missing_count,
  CASE WHEN rows > 0 THEN (null_count + blank_string_count) / rows END AS missing_pct
FROM (
SELECT 'airplanes' AS "table", 'aircraft_registration' AS "column", 'string' AS dtype, count(*) AS rows,
  count(*) FILTER (WHERE "aircraft_registration" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE regexp_replace("aircraft_registration", '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') = '') AS BIGINT) AS blank_string_count FROM airplanes
UNION ALL
SELECT 'airplanes' AS "table", 'model' AS "column", 'string' AS dtype, count(*) AS rows,
  count(*) FILTER (WHERE "model" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE regexp_replace("model", '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') = '') AS BIGINT) AS blank_string_count FROM airplanes
UNION ALL
SELECT 'airplanes' AS "table", 'seats_business' AS "column", 'bigint' AS dtype, count(*) AS rows,
  count(*) FILTER (WHERE "seats_business" IS NULL) AS null_count, CAST(0 AS BIGINT) AS blank_string_count FROM airplanes
UNION ALL
SELECT 'airplanes' AS "table", 'seats_premium' AS "column", 'bigint' AS dtype, count(*) AS rows,
  count(*) FILTER (WHERE "seats_premium" IS NULL) AS null_count, CAST(0 AS BIGINT) AS blank_string_count FROM airplanes
UNION ALL
SELECT 'airplanes' AS "table", 'seats_economy' AS "column", 'bigint' AS dtype, count(*) AS rows,
  count(*) FILTER (WHERE "seats_economy" IS NULL) AS null_count, CAST(0 AS BIGINT) AS blank_string_count FROM airplanes
UNION ALL
SELECT 'airplanes' AS "table", 'crew_members' AS "column", 'bigint' AS dtype, count(*) AS rows,
  count(*) FILTER (WHERE "crew_members" IS NULL) AS null_count, CAST(0 AS BIGINT) AS blank_string_count FROM airplanes
UNION ALL
SELECT 'airplanes' AS "table", 'build_date' AS "column", 'string' AS dtype, count(*) AS rows,
  count(*) FILTER (WHERE "build_date" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE regexp_replace("build_date", '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') = '') AS BIGINT) AS blank_string_count FROM airplanes
UNION ALL
SELECT 'airplanes' AS "table", 'maintenance_last_acheck' AS "column", 'date' AS dtype, count(*) AS rows,
  count(*) FILTER (WHERE "maintenance_last_acheck" IS NULL) AS null_count, CAST(0 AS BIGINT) AS blank_string_count FROM airplanes
UNION ALL
SELECT 'airplanes' AS "table", 'maintenance_last_bcheck' AS "column", 'date' AS dtype, count(*) AS rows,
  count(*) FILTER (WHERE "maintenance_last_bcheck" IS NULL) AS null_count, CAST(0 AS BIGINT) AS blank_string_count FROM airplanes
UNION ALL
SELECT 'airplanes' AS "table", 'fuel_gallons_hour' AS "column", 'bigint' AS dtype, count(*) AS rows,
  count(*) FILTER (WHERE "fuel_gallons_hour" IS NULL) AS null_count, CAST(0 AS BIGINT) AS blank_string_count FROM airplanes
UNION ALL
SELECT 'airplanes' AS "table", 'maintenance_takeoffs' AS "column", 'bigint' AS dtype, count(*) AS rows,
  count(*) FILTER (WHERE "maintenance_takeoffs" IS NULL) AS null_count, CAST(0 AS BIGINT) AS blank_string_count FROM airplanes
UNION ALL
SELECT 'airplanes' AS "table", 'maintenance_flight_hours' AS "column", 'bigint' AS dtype, count(*) AS rows,
  count(*) FILTER (WHERE "maintenance_flight_hours" IS NULL) AS null_count, CAST(0 AS BIGINT) AS blank_string_count FROM airplanes
UNION ALL
SELECT 'airplanes' AS "table", 'total_flight_distance' AS "column", 'bigint' AS dtype, count(*) AS rows,
  count(*) FILTER (WHERE "total_flight_distance" IS NULL) AS null_count, CAST(0 AS BIGINT) AS blank_string_count FROM airplanes
UNION ALL
SELECT 'airports' AS "table", 'iata_code' AS "column", 'string' AS dtype, count(*) AS rows,
  count(*) FILTER (WHERE "iata_code" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE regexp_replace("iata_code", '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') = '') AS BIGINT) AS blank_string_count FROM airports
UNION ALL
SELECT 'airports' AS "table", 'airport' AS "column", 'string' AS dtype, count(*) AS rows,
  count(*) FILTER (WHERE "airport" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE regexp_replace("airport", '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') = '') AS BIGINT) AS blank_string_count FROM airports
UNION ALL
SELECT 'airports' AS "table", 'city' AS "column", 'string' AS dtype, count(*) AS rows,
  count(*) FILTER (WHERE "city" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE regexp_replace("city", '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') = '') AS BIGINT) AS blank_string_count FROM airports
UNION ALL
SELECT 'airports' AS "table", 'country' AS "column", 'string' AS dtype, count(*) AS rows,
  count(*) FILTER (WHERE "country" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE regexp_replace("country", '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') = '') AS BIGINT) AS blank_string_count FROM airports
UNION ALL
SELECT 'airports' AS "table", 'continent' AS "column", 'string' AS dtype, count(*) AS rows,
  count(*) FILTER (WHERE "continent" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE regexp_replace("continent", '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') = '') AS BIGINT) AS blank_string_count FROM airports
UNION ALL
SELECT 'airports' AS "table", 'timezone' AS "column", 'string' AS dtype, count(*) AS rows,
  count(*) FILTER (WHERE "timezone" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE regexp_replace("timezone", '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') = '') AS BIGINT) AS blank_string_count FROM airports
UNION ALL
SELECT 'airports' AS "table", 'latitude' AS "column", 'double' AS dtype, count(*) AS rows,
  count(*) FILTER (WHERE "latitude" IS NULL) AS null_count, CAST(0 AS BIGINT) AS blank_string_count FROM airports
UNION ALL
SELECT 'airports' AS "table", 'longitude' AS "column", 'double' AS dtype, count(*) AS rows,
  count(*) FILTER (WHERE "longitude" IS NULL) AS null_count, CAST(0 AS BIGINT) AS blank_string_count FROM airports
UNION ALL
SELECT 'airports' AS "table", 'airport_tax' AS "column", 'double' AS dtype, count(*) AS rows,
  count(*) FILTER (WHERE "airport_tax" IS NULL) AS null_count, CAST(0 AS BIGINT) AS blank_string_count FROM airports
UNION ALL
SELECT 'flights' AS "table", 'flight_id' AS "column", 'string' AS dtype, count(*) AS rows,
  count(*) FILTER (WHERE "flight_id" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE regexp_replace("flight_id", '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') = '') AS BIGINT) AS blank_string_count FROM flights
UNION ALL
SELECT 'flights' AS "table", 'flight_leg' AS "column", 'bigint' AS dtype, count(*) AS rows,
  count(*) FILTER (WHERE "flight_leg" IS NULL) AS null_count, CAST(0 AS BIGINT) AS blank_string_count FROM flights
UNION ALL
SELECT 'flights' AS "table", 'frequency' AS "column", 'string' AS dtype, count(*) AS rows,
  count(*) FILTER (WHERE "frequency" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE regexp_replace("frequency", '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') = '') AS BIGINT) AS blank_string_count FROM flights
UNION ALL
SELECT 'flights' AS "table", 'route_code' AS "column", 'string' AS dtype, count(*) AS rows,
  count(*) FILTER (WHERE "route_code" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE regexp_replace("route_code", '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') = '') AS BIGINT) AS blank_string_count FROM flights
UNION ALL
SELECT 'flights' AS "table", 'departure' AS "column", 'timestamp_ntz' AS dtype, count(*) AS rows,
  count(*) FILTER (WHERE "departure" IS NULL) AS null_count, CAST(0 AS BIGINT) AS blank_string_count FROM flights
UNION ALL
SELECT 'flights' AS "table", 'arrival' AS "column", 'timestamp_ntz' AS dtype, count(*) AS rows,
  count(*) FILTER (WHERE "arrival" IS NULL) AS null_count, CAST(0 AS BIGINT) AS blank_string_count FROM flights
UNION ALL
SELECT 'flights' AS "table", 'airplane' AS "column", 'string' AS dtype, count(*) AS rows,
  count(*) FILTER (WHERE "airplane" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE regexp_replace("airplane", '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') = '') AS BIGINT) AS blank_string_count FROM flights
UNION ALL
SELECT 'flights' AS "table", 'price_economy' AS "column", 'decimal(10,2)' AS dtype, count(*) AS rows,
  count(*) FILTER (WHERE "price_economy" IS NULL) AS null_count, CAST(0 AS BIGINT) AS blank_string_count FROM flights
UNION ALL
SELECT 'flights' AS "table", 'price_premium' AS "column", 'decimal(10,2)' AS dtype, count(*) AS rows,
  count(*) FILTER (WHERE "price_premium" IS NULL) AS null_count, CAST(0 AS BIGINT) AS blank_string_count FROM flights
UNION ALL
SELECT 'flights' AS "table", 'price_business' AS "column", 'decimal(10,2)' AS dtype, count(*) AS rows,
  count(*) FILTER (WHERE "price_business" IS NULL) AS null_count, CAST(0 AS BIGINT) AS blank_string_count FROM flights
UNION ALL
SELECT 'passengers' AS "table", 'id' AS "column", 'bigint' AS dtype, count(*) AS rows,
  count(*) FILTER (WHERE "id" IS NULL) AS null_count, CAST(0 AS BIGINT) AS blank_string_count FROM passengers
UNION ALL
SELECT 'passengers' AS "table", 'firstnme' AS "column", 'string' AS dtype, count(*) AS rows,
  count(*) FILTER (WHERE "firstnme" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE regexp_replace("firstnme", '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') = '') AS BIGINT) AS blank_string_count FROM passengers
UNION ALL
SELECT 'passengers' AS "table", 'lastname' AS "column", 'string' AS dtype, count(*) AS rows,
  count(*) FILTER (WHERE "lastname" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE regexp_replace("lastname", '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') = '') AS BIGINT) AS blank_string_count FROM passengers
UNION ALL
SELECT 'passengers' AS "table", 'gender' AS "column", 'string' AS dtype, count(*) AS rows,
  count(*) FILTER (WHERE "gender" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE regexp_replace("gender", '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') = '') AS BIGINT) AS blank_string_count FROM passengers
UNION ALL
SELECT 'passengers' AS "table", 'birth_date' AS "column", 'string' AS dtype, count(*) AS rows,
  count(*) FILTER (WHERE "birth_date" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE regexp_replace("birth_date", '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') = '') AS BIGINT) AS blank_string_count FROM passengers
UNION ALL
SELECT 'passengers' AS "table", 'country' AS "column", 'string' AS dtype, count(*) AS rows,
  count(*) FILTER (WHERE "country" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE regexp_replace("country", '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') = '') AS BIGINT) AS blank_string_count FROM passengers
UNION ALL
SELECT 'passengers' AS "table", 'vipcard' AS "column", 'string' AS dtype, count(*) AS rows,
  count(*) FILTER (WHERE "vipcard" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE regexp_replace("vipcard", '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') = '') AS BIGINT) AS blank_string_count FROM passengers
UNION ALL
SELECT 'routes' AS "table", 'route_code' AS "column", 'string' AS dtype, count(*) AS rows,
  count(*) FILTER (WHERE "route_code" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE regexp_replace("route_code", '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') = '') AS BIGINT) AS blank_string_count FROM routes
UNION ALL
SELECT 'routes' AS "table", 'origin' AS "column", 'string' AS dtype, count(*) AS rows,
  count(*) FILTER (WHERE "origin" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE regexp_replace("origin", '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') = '') AS BIGINT) AS blank_string_count FROM routes
UNION ALL
SELECT 'routes' AS "table", 'destination' AS "column", 'string' AS dtype, count(*) AS rows,
  count(*) FILTER (WHERE "destination" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE regexp_replace("destination", '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') = '') AS BIGINT) AS blank_string_count FROM routes
UNION ALL
SELECT 'routes' AS "table", 'parent_route' AS "column", 'string' AS dtype, count(*) AS rows,
  count(*) FILTER (WHERE "parent_route" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE regexp_replace("parent_route", '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') = '') AS BIGINT) AS blank_string_count FROM routes
UNION ALL
SELECT 'routes' AS "table", 'leg_number' AS "column", 'bigint' AS dtype, count(*) AS rows,
  count(*) FILTER (WHERE "leg_number" IS NULL) AS null_count, CAST(0 AS BIGINT) AS blank_string_count FROM routes
UNION ALL
SELECT 'routes' AS "table", 'distance' AS "column", 'bigint' AS dtype, count(*) AS rows,
  count(*) FILTER (WHERE "distance" IS NULL) AS null_count, CAST(0 AS BIGINT) AS blank_string_count FROM routes
UNION ALL
SELECT 'routes' AS "table", 'flight_minutes' AS "column", 'bigint' AS dtype, count(*) AS rows,
  count(*) FILTER (WHERE "flight_minutes" IS NULL) AS null_count, CAST(0 AS BIGINT) AS blank_string_count FROM routes
UNION ALL
SELECT 'tickets' AS "table", 'ticket_id' AS "column", 'bigint' AS dtype, count(*) AS rows,
  count(*) FILTER (WHERE "ticket_id" IS NULL) AS null_count, CAST(0 AS BIGINT) AS blank_string_count FROM tickets
UNION ALL
SELECT 'tickets' AS "table", 'passenger_id' AS "column", 'bigint' AS dtype, count(*) AS rows,
  count(*) FILTER (WHERE "passenger_id" IS NULL) AS null_count, CAST(0 AS BIGINT) AS blank_string_count FROM tickets
UNION ALL
SELECT 'tickets' AS "table", 'flight_id' AS "column", 'string' AS dtype, count(*) AS rows,
  count(*) FILTER (WHERE "flight_id" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE regexp_replace("flight_id", '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') = '') AS BIGINT) AS blank_string_count FROM tickets
UNION ALL
SELECT 'tickets' AS "table", 'route_code' AS "column", 'string' AS dtype, count(*) AS rows,
  count(*) FILTER (WHERE "route_code" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE regexp_replace("route_code", '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') = '') AS BIGINT) AS blank_string_count FROM tickets
UNION ALL
SELECT 'tickets' AS "table", 'departure' AS "column", 'string' AS dtype, count(*) AS rows,
  count(*) FILTER (WHERE "departure" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE regexp_replace("departure", '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') = '') AS BIGINT) AS blank_string_count FROM tickets
UNION ALL
SELECT 'tickets' AS "table", 'class' AS "column", 'string' AS dtype, count(*) AS rows,
  count(*) FILTER (WHERE "class" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE regexp_replace("class", '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') = '') AS BIGINT) AS blank_string_count FROM tickets
UNION ALL
SELECT 'tickets' AS "table", 'seat' AS "column", 'string' AS dtype, count(*) AS rows,
  count(*) FILTER (WHERE "seat" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE regexp_replace("seat", '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') = '') AS BIGINT) AS blank_string_count FROM tickets
UNION ALL
SELECT 'tickets' AS "table", 'price' AS "column", 'decimal(10,2)' AS dtype, count(*) AS rows,
  count(*) FILTER (WHERE "price" IS NULL) AS null_count, CAST(0 AS BIGINT) AS blank_string_count FROM tickets
UNION ALL
SELECT 'tickets' AS "table", 'airport_tax' AS "column", 'decimal(8,2)' AS dtype, count(*) AS rows,
  count(*) FILTER (WHERE "airport_tax" IS NULL) AS null_count, CAST(0 AS BIGINT) AS blank_string_count FROM tickets
UNION ALL
SELECT 'tickets' AS "table", 'local_tax' AS "column", 'decimal(8,2)' AS dtype, count(*) AS rows,
  count(*) FILTER (WHERE "local_tax" IS NULL) AS null_count, CAST(0 AS BIGINT) AS blank_string_count FROM tickets
UNION ALL
SELECT 'tickets' AS "table", 'total_amount' AS "column", 'decimal(12,2)' AS dtype, count(*) AS rows,
  count(*) FILTER (WHERE "total_amount" IS NULL) AS null_count, CAST(0 AS BIGINT) AS blank_string_count FROM tickets
)
