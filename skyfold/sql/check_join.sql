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
)
SELECT 'flights to routes' AS "join", l.left_rows, j.joined_rows, u.unmatched_rows, d.duplicate_right_keys,
       j.joined_rows = l.left_rows AS row_count_ok, u.unmatched_rows = 0 AS all_keys_matched
FROM (SELECT count(*) AS left_rows FROM flights_clean) l,
     (SELECT count(*) AS joined_rows FROM flights_clean x LEFT JOIN routes_clean y ON x.route_code = y.route_code) j,
     (SELECT count(*) AS unmatched_rows FROM flights_clean x WHERE x.route_code IS NULL OR x.route_code NOT IN (SELECT route_code FROM routes_clean WHERE route_code IS NOT NULL)) u,
     (SELECT count(*) AS duplicate_right_keys FROM (SELECT route_code FROM routes_clean GROUP BY route_code HAVING count(*) > 1)) d
