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
)
SELECT * FROM flights_e
