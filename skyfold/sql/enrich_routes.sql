WITH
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
routes_e AS (
  SELECT *,
    CASE WHEN distance < 1500 THEN 'short' WHEN distance < 4000 THEN 'medium'
         WHEN distance < 8000 THEN 'long' ELSE 'very long' END AS distance_band,
    flight_minutes / 60.0 AS flight_hours,
    CASE WHEN flight_minutes > 0 THEN round_even(distance / (flight_minutes / 60.0) * 10, 0) / 10 END AS average_speed,
    parent_route IS NOT NULL AS has_parent_route
  FROM routes_clean
)
SELECT * FROM routes_e
