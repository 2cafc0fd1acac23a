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
FROM tickets
