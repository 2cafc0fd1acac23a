SELECT *, CAST(year(build_date) AS INTEGER) AS year, CAST(month(build_date) AS INTEGER) AS month,
       CAST(isodow(build_date) AS INTEGER) AS weekday
FROM (
SELECT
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
FROM airplanes
)
