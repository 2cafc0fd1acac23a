SELECT 'ticket_id' AS "column", 'bigint' AS dtype, count(*) FILTER (WHERE "ticket_id" IS NULL) AS nulls,
  count(DISTINCT "ticket_id") + CASE WHEN count(*) FILTER (WHERE "ticket_id" IS NULL) > 0 THEN 1 ELSE 0 END AS n_unique,
  count(*) FILTER (WHERE "ticket_id" IS NULL) / greatest(count(*), 1) AS null_rate FROM tickets
UNION ALL
SELECT 'passenger_id' AS "column", 'bigint' AS dtype, count(*) FILTER (WHERE "passenger_id" IS NULL) AS nulls,
  count(DISTINCT "passenger_id") + CASE WHEN count(*) FILTER (WHERE "passenger_id" IS NULL) > 0 THEN 1 ELSE 0 END AS n_unique,
  count(*) FILTER (WHERE "passenger_id" IS NULL) / greatest(count(*), 1) AS null_rate FROM tickets
UNION ALL
SELECT 'flight_id' AS "column", 'string' AS dtype, count(*) FILTER (WHERE "flight_id" IS NULL) AS nulls,
  count(DISTINCT "flight_id") + CASE WHEN count(*) FILTER (WHERE "flight_id" IS NULL) > 0 THEN 1 ELSE 0 END AS n_unique,
  count(*) FILTER (WHERE "flight_id" IS NULL) / greatest(count(*), 1) AS null_rate FROM tickets
UNION ALL
SELECT 'route_code' AS "column", 'string' AS dtype, count(*) FILTER (WHERE "route_code" IS NULL) AS nulls,
  count(DISTINCT "route_code") + CASE WHEN count(*) FILTER (WHERE "route_code" IS NULL) > 0 THEN 1 ELSE 0 END AS n_unique,
  count(*) FILTER (WHERE "route_code" IS NULL) / greatest(count(*), 1) AS null_rate FROM tickets
UNION ALL
SELECT 'departure' AS "column", 'string' AS dtype, count(*) FILTER (WHERE "departure" IS NULL) AS nulls,
  count(DISTINCT "departure") + CASE WHEN count(*) FILTER (WHERE "departure" IS NULL) > 0 THEN 1 ELSE 0 END AS n_unique,
  count(*) FILTER (WHERE "departure" IS NULL) / greatest(count(*), 1) AS null_rate FROM tickets
UNION ALL
SELECT 'class' AS "column", 'string' AS dtype, count(*) FILTER (WHERE "class" IS NULL) AS nulls,
  count(DISTINCT "class") + CASE WHEN count(*) FILTER (WHERE "class" IS NULL) > 0 THEN 1 ELSE 0 END AS n_unique,
  count(*) FILTER (WHERE "class" IS NULL) / greatest(count(*), 1) AS null_rate FROM tickets
UNION ALL
SELECT 'seat' AS "column", 'string' AS dtype, count(*) FILTER (WHERE "seat" IS NULL) AS nulls,
  count(DISTINCT "seat") + CASE WHEN count(*) FILTER (WHERE "seat" IS NULL) > 0 THEN 1 ELSE 0 END AS n_unique,
  count(*) FILTER (WHERE "seat" IS NULL) / greatest(count(*), 1) AS null_rate FROM tickets
UNION ALL
SELECT 'price' AS "column", 'decimal(10,2)' AS dtype, count(*) FILTER (WHERE "price" IS NULL) AS nulls,
  count(DISTINCT "price") + CASE WHEN count(*) FILTER (WHERE "price" IS NULL) > 0 THEN 1 ELSE 0 END AS n_unique,
  count(*) FILTER (WHERE "price" IS NULL) / greatest(count(*), 1) AS null_rate FROM tickets
UNION ALL
SELECT 'airport_tax' AS "column", 'decimal(8,2)' AS dtype, count(*) FILTER (WHERE "airport_tax" IS NULL) AS nulls,
  count(DISTINCT "airport_tax") + CASE WHEN count(*) FILTER (WHERE "airport_tax" IS NULL) > 0 THEN 1 ELSE 0 END AS n_unique,
  count(*) FILTER (WHERE "airport_tax" IS NULL) / greatest(count(*), 1) AS null_rate FROM tickets
UNION ALL
SELECT 'local_tax' AS "column", 'decimal(8,2)' AS dtype, count(*) FILTER (WHERE "local_tax" IS NULL) AS nulls,
  count(DISTINCT "local_tax") + CASE WHEN count(*) FILTER (WHERE "local_tax" IS NULL) > 0 THEN 1 ELSE 0 END AS n_unique,
  count(*) FILTER (WHERE "local_tax" IS NULL) / greatest(count(*), 1) AS null_rate FROM tickets
UNION ALL
SELECT 'total_amount' AS "column", 'decimal(12,2)' AS dtype, count(*) FILTER (WHERE "total_amount" IS NULL) AS nulls,
  count(DISTINCT "total_amount") + CASE WHEN count(*) FILTER (WHERE "total_amount" IS NULL) > 0 THEN 1 ELSE 0 END AS n_unique,
  count(*) FILTER (WHERE "total_amount" IS NULL) / greatest(count(*), 1) AS null_rate FROM tickets
