SELECT * FROM (
SELECT 'flight_id', count("flight_id"), count(*) FILTER (WHERE "flight_id" IS NULL), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE) FROM flights
UNION ALL
SELECT 'flight_leg', count("flight_leg"), count(*) FILTER (WHERE "flight_leg" IS NULL), avg(CAST("flight_leg" AS DOUBLE)), stddev_samp(CAST("flight_leg" AS DOUBLE)), min(CAST("flight_leg" AS DOUBLE)), quantile_cont(CAST("flight_leg" AS DOUBLE), 0.25), quantile_cont(CAST("flight_leg" AS DOUBLE), 0.5), quantile_cont(CAST("flight_leg" AS DOUBLE), 0.75), max(CAST("flight_leg" AS DOUBLE)) FROM flights
UNION ALL
SELECT 'frequency', count("frequency"), count(*) FILTER (WHERE "frequency" IS NULL), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE) FROM flights
UNION ALL
SELECT 'route_code', count("route_code"), count(*) FILTER (WHERE "route_code" IS NULL), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE) FROM flights
UNION ALL
SELECT 'departure', count("departure"), count(*) FILTER (WHERE "departure" IS NULL), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE) FROM flights
UNION ALL
SELECT 'arrival', count("arrival"), count(*) FILTER (WHERE "arrival" IS NULL), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE) FROM flights
UNION ALL
SELECT 'airplane', count("airplane"), count(*) FILTER (WHERE "airplane" IS NULL), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE) FROM flights
UNION ALL
SELECT 'price_economy', count("price_economy"), count(*) FILTER (WHERE "price_economy" IS NULL), avg(CAST("price_economy" AS DOUBLE)), stddev_samp(CAST("price_economy" AS DOUBLE)), min(CAST("price_economy" AS DOUBLE)), quantile_cont(CAST("price_economy" AS DOUBLE), 0.25), quantile_cont(CAST("price_economy" AS DOUBLE), 0.5), quantile_cont(CAST("price_economy" AS DOUBLE), 0.75), max(CAST("price_economy" AS DOUBLE)) FROM flights
UNION ALL
SELECT 'price_premium', count("price_premium"), count(*) FILTER (WHERE "price_premium" IS NULL), avg(CAST("price_premium" AS DOUBLE)), stddev_samp(CAST("price_premium" AS DOUBLE)), min(CAST("price_premium" AS DOUBLE)), quantile_cont(CAST("price_premium" AS DOUBLE), 0.25), quantile_cont(CAST("price_premium" AS DOUBLE), 0.5), quantile_cont(CAST("price_premium" AS DOUBLE), 0.75), max(CAST("price_premium" AS DOUBLE)) FROM flights
UNION ALL
SELECT 'price_business', count("price_business"), count(*) FILTER (WHERE "price_business" IS NULL), avg(CAST("price_business" AS DOUBLE)), stddev_samp(CAST("price_business" AS DOUBLE)), min(CAST("price_business" AS DOUBLE)), quantile_cont(CAST("price_business" AS DOUBLE), 0.25), quantile_cont(CAST("price_business" AS DOUBLE), 0.5), quantile_cont(CAST("price_business" AS DOUBLE), 0.75), max(CAST("price_business" AS DOUBLE)) FROM flights
) AS d("column", count, null_count, mean, std, min, q25, q50, q75, max)
