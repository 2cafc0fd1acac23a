SELECT 'airplanes' AS "table", 'seats_business' AS "column", min(CAST("seats_business" AS DOUBLE)) FILTER (WHERE NOT isnan(CAST("seats_business" AS DOUBLE))) AS min, avg(CAST("seats_business" AS DOUBLE)) AS mean, median(CAST("seats_business" AS DOUBLE)) AS median, max(CAST("seats_business" AS DOUBLE)) FILTER (WHERE NOT isnan(CAST("seats_business" AS DOUBLE))) AS max FROM airplanes
UNION ALL
SELECT 'airplanes' AS "table", 'seats_premium' AS "column", min(CAST("seats_premium" AS DOUBLE)) FILTER (WHERE NOT isnan(CAST("seats_premium" AS DOUBLE))) AS min, avg(CAST("seats_premium" AS DOUBLE)) AS mean, median(CAST("seats_premium" AS DOUBLE)) AS median, max(CAST("seats_premium" AS DOUBLE)) FILTER (WHERE NOT isnan(CAST("seats_premium" AS DOUBLE))) AS max FROM airplanes
UNION ALL
SELECT 'airplanes' AS "table", 'seats_economy' AS "column", min(CAST("seats_economy" AS DOUBLE)) FILTER (WHERE NOT isnan(CAST("seats_economy" AS DOUBLE))) AS min, avg(CAST("seats_economy" AS DOUBLE)) AS mean, median(CAST("seats_economy" AS DOUBLE)) AS median, max(CAST("seats_economy" AS DOUBLE)) FILTER (WHERE NOT isnan(CAST("seats_economy" AS DOUBLE))) AS max FROM airplanes
UNION ALL
SELECT 'airplanes' AS "table", 'crew_members' AS "column", min(CAST("crew_members" AS DOUBLE)) FILTER (WHERE NOT isnan(CAST("crew_members" AS DOUBLE))) AS min, avg(CAST("crew_members" AS DOUBLE)) AS mean, median(CAST("crew_members" AS DOUBLE)) AS median, max(CAST("crew_members" AS DOUBLE)) FILTER (WHERE NOT isnan(CAST("crew_members" AS DOUBLE))) AS max FROM airplanes
UNION ALL
SELECT 'airplanes' AS "table", 'fuel_gallons_hour' AS "column", min(CAST("fuel_gallons_hour" AS DOUBLE)) FILTER (WHERE NOT isnan(CAST("fuel_gallons_hour" AS DOUBLE))) AS min, avg(CAST("fuel_gallons_hour" AS DOUBLE)) AS mean, median(CAST("fuel_gallons_hour" AS DOUBLE)) AS median, max(CAST("fuel_gallons_hour" AS DOUBLE)) FILTER (WHERE NOT isnan(CAST("fuel_gallons_hour" AS DOUBLE))) AS max FROM airplanes
UNION ALL
SELECT 'airplanes' AS "table", 'maintenance_takeoffs' AS "column", min(CAST("maintenance_takeoffs" AS DOUBLE)) FILTER (WHERE NOT isnan(CAST("maintenance_takeoffs" AS DOUBLE))) AS min, avg(CAST("maintenance_takeoffs" AS DOUBLE)) AS mean, median(CAST("maintenance_takeoffs" AS DOUBLE)) AS median, max(CAST("maintenance_takeoffs" AS DOUBLE)) FILTER (WHERE NOT isnan(CAST("maintenance_takeoffs" AS DOUBLE))) AS max FROM airplanes
UNION ALL
SELECT 'airplanes' AS "table", 'maintenance_flight_hours' AS "column", min(CAST("maintenance_flight_hours" AS DOUBLE)) FILTER (WHERE NOT isnan(CAST("maintenance_flight_hours" AS DOUBLE))) AS min, avg(CAST("maintenance_flight_hours" AS DOUBLE)) AS mean, median(CAST("maintenance_flight_hours" AS DOUBLE)) AS median, max(CAST("maintenance_flight_hours" AS DOUBLE)) FILTER (WHERE NOT isnan(CAST("maintenance_flight_hours" AS DOUBLE))) AS max FROM airplanes
UNION ALL
SELECT 'airplanes' AS "table", 'total_flight_distance' AS "column", min(CAST("total_flight_distance" AS DOUBLE)) FILTER (WHERE NOT isnan(CAST("total_flight_distance" AS DOUBLE))) AS min, avg(CAST("total_flight_distance" AS DOUBLE)) AS mean, median(CAST("total_flight_distance" AS DOUBLE)) AS median, max(CAST("total_flight_distance" AS DOUBLE)) FILTER (WHERE NOT isnan(CAST("total_flight_distance" AS DOUBLE))) AS max FROM airplanes
UNION ALL
SELECT 'airports' AS "table", 'latitude' AS "column", min(CAST("latitude" AS DOUBLE)) FILTER (WHERE NOT isnan(CAST("latitude" AS DOUBLE))) AS min, avg(CAST("latitude" AS DOUBLE)) AS mean, median(CAST("latitude" AS DOUBLE)) AS median, max(CAST("latitude" AS DOUBLE)) FILTER (WHERE NOT isnan(CAST("latitude" AS DOUBLE))) AS max FROM airports
UNION ALL
SELECT 'airports' AS "table", 'longitude' AS "column", min(CAST("longitude" AS DOUBLE)) FILTER (WHERE NOT isnan(CAST("longitude" AS DOUBLE))) AS min, avg(CAST("longitude" AS DOUBLE)) AS mean, median(CAST("longitude" AS DOUBLE)) AS median, max(CAST("longitude" AS DOUBLE)) FILTER (WHERE NOT isnan(CAST("longitude" AS DOUBLE))) AS max FROM airports
UNION ALL
SELECT 'airports' AS "table", 'airport_tax' AS "column", min(CAST("airport_tax" AS DOUBLE)) FILTER (WHERE NOT isnan(CAST("airport_tax" AS DOUBLE))) AS min, avg(CAST("airport_tax" AS DOUBLE)) AS mean, median(CAST("airport_tax" AS DOUBLE)) AS median, max(CAST("airport_tax" AS DOUBLE)) FILTER (WHERE NOT isnan(CAST("airport_tax" AS DOUBLE))) AS max FROM airports
UNION ALL
SELECT 'flights' AS "table", 'flight_leg' AS "column", min(CAST("flight_leg" AS DOUBLE)) FILTER (WHERE NOT isnan(CAST("flight_leg" AS DOUBLE))) AS min, avg(CAST("flight_leg" AS DOUBLE)) AS mean, median(CAST("flight_leg" AS DOUBLE)) AS median, max(CAST("flight_leg" AS DOUBLE)) FILTER (WHERE NOT isnan(CAST("flight_leg" AS DOUBLE))) AS max FROM flights
UNION ALL
SELECT 'flights' AS "table", 'price_economy' AS "column", min(CAST("price_economy" AS DOUBLE)) FILTER (WHERE NOT isnan(CAST("price_economy" AS DOUBLE))) AS min, avg(CAST("price_economy" AS DOUBLE)) AS mean, median(CAST("price_economy" AS DOUBLE)) AS median, max(CAST("price_economy" AS DOUBLE)) FILTER (WHERE NOT isnan(CAST("price_economy" AS DOUBLE))) AS max FROM flights
UNION ALL
SELECT 'flights' AS "table", 'price_premium' AS "column", min(CAST("price_premium" AS DOUBLE)) FILTER (WHERE NOT isnan(CAST("price_premium" AS DOUBLE))) AS min, avg(CAST("price_premium" AS DOUBLE)) AS mean, median(CAST("price_premium" AS DOUBLE)) AS median, max(CAST("price_premium" AS DOUBLE)) FILTER (WHERE NOT isnan(CAST("price_premium" AS DOUBLE))) AS max FROM flights
UNION ALL
SELECT 'flights' AS "table", 'price_business' AS "column", min(CAST("price_business" AS DOUBLE)) FILTER (WHERE NOT isnan(CAST("price_business" AS DOUBLE))) AS min, avg(CAST("price_business" AS DOUBLE)) AS mean, median(CAST("price_business" AS DOUBLE)) AS median, max(CAST("price_business" AS DOUBLE)) FILTER (WHERE NOT isnan(CAST("price_business" AS DOUBLE))) AS max FROM flights
UNION ALL
SELECT 'passengers' AS "table", 'id' AS "column", min(CAST("id" AS DOUBLE)) FILTER (WHERE NOT isnan(CAST("id" AS DOUBLE))) AS min, avg(CAST("id" AS DOUBLE)) AS mean, median(CAST("id" AS DOUBLE)) AS median, max(CAST("id" AS DOUBLE)) FILTER (WHERE NOT isnan(CAST("id" AS DOUBLE))) AS max FROM passengers
UNION ALL
SELECT 'routes' AS "table", 'leg_number' AS "column", min(CAST("leg_number" AS DOUBLE)) FILTER (WHERE NOT isnan(CAST("leg_number" AS DOUBLE))) AS min, avg(CAST("leg_number" AS DOUBLE)) AS mean, median(CAST("leg_number" AS DOUBLE)) AS median, max(CAST("leg_number" AS DOUBLE)) FILTER (WHERE NOT isnan(CAST("leg_number" AS DOUBLE))) AS max FROM routes
UNION ALL
SELECT 'routes' AS "table", 'distance' AS "column", min(CAST("distance" AS DOUBLE)) FILTER (WHERE NOT isnan(CAST("distance" AS DOUBLE))) AS min, avg(CAST("distance" AS DOUBLE)) AS mean, median(CAST("distance" AS DOUBLE)) AS median, max(CAST("distance" AS DOUBLE)) FILTER (WHERE NOT isnan(CAST("distance" AS DOUBLE))) AS max FROM routes
UNION ALL
SELECT 'routes' AS "table", 'flight_minutes' AS "column", min(CAST("flight_minutes" AS DOUBLE)) FILTER (WHERE NOT isnan(CAST("flight_minutes" AS DOUBLE))) AS min, avg(CAST("flight_minutes" AS DOUBLE)) AS mean, median(CAST("flight_minutes" AS DOUBLE)) AS median, max(CAST("flight_minutes" AS DOUBLE)) FILTER (WHERE NOT isnan(CAST("flight_minutes" AS DOUBLE))) AS max FROM routes
UNION ALL
SELECT 'tickets' AS "table", 'ticket_id' AS "column", min(CAST("ticket_id" AS DOUBLE)) FILTER (WHERE NOT isnan(CAST("ticket_id" AS DOUBLE))) AS min, avg(CAST("ticket_id" AS DOUBLE)) AS mean, median(CAST("ticket_id" AS DOUBLE)) AS median, max(CAST("ticket_id" AS DOUBLE)) FILTER (WHERE NOT isnan(CAST("ticket_id" AS DOUBLE))) AS max FROM tickets
UNION ALL
SELECT 'tickets' AS "table", 'passenger_id' AS "column", min(CAST("passenger_id" AS DOUBLE)) FILTER (WHERE NOT isnan(CAST("passenger_id" AS DOUBLE))) AS min, avg(CAST("passenger_id" AS DOUBLE)) AS mean, median(CAST("passenger_id" AS DOUBLE)) AS median, max(CAST("passenger_id" AS DOUBLE)) FILTER (WHERE NOT isnan(CAST("passenger_id" AS DOUBLE))) AS max FROM tickets
UNION ALL
SELECT 'tickets' AS "table", 'price' AS "column", min(CAST("price" AS DOUBLE)) FILTER (WHERE NOT isnan(CAST("price" AS DOUBLE))) AS min, avg(CAST("price" AS DOUBLE)) AS mean, median(CAST("price" AS DOUBLE)) AS median, max(CAST("price" AS DOUBLE)) FILTER (WHERE NOT isnan(CAST("price" AS DOUBLE))) AS max FROM tickets
UNION ALL
SELECT 'tickets' AS "table", 'airport_tax' AS "column", min(CAST("airport_tax" AS DOUBLE)) FILTER (WHERE NOT isnan(CAST("airport_tax" AS DOUBLE))) AS min, avg(CAST("airport_tax" AS DOUBLE)) AS mean, median(CAST("airport_tax" AS DOUBLE)) AS median, max(CAST("airport_tax" AS DOUBLE)) FILTER (WHERE NOT isnan(CAST("airport_tax" AS DOUBLE))) AS max FROM tickets
UNION ALL
SELECT 'tickets' AS "table", 'local_tax' AS "column", min(CAST("local_tax" AS DOUBLE)) FILTER (WHERE NOT isnan(CAST("local_tax" AS DOUBLE))) AS min, avg(CAST("local_tax" AS DOUBLE)) AS mean, median(CAST("local_tax" AS DOUBLE)) AS median, max(CAST("local_tax" AS DOUBLE)) FILTER (WHERE NOT isnan(CAST("local_tax" AS DOUBLE))) AS max FROM tickets
UNION ALL
SELECT 'tickets' AS "table", 'total_amount' AS "column", min(CAST("total_amount" AS DOUBLE)) FILTER (WHERE NOT isnan(CAST("total_amount" AS DOUBLE))) AS min, avg(CAST("total_amount" AS DOUBLE)) AS mean, median(CAST("total_amount" AS DOUBLE)) AS median, max(CAST("total_amount" AS DOUBLE)) FILTER (WHERE NOT isnan(CAST("total_amount" AS DOUBLE))) AS max FROM tickets
ORDER BY 1, 2
