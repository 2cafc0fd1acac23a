-- reads flight_master
f AS (
  SELECT DISTINCT origin_iata_code AS o, destination_iata_code AS d, flight_id AS id, departure AS dep, arrival AS arr
  FROM flight_master
  WHERE origin_iata_code <> destination_iata_code AND arrival > departure
),
two AS (
  SELECT a.o, a.d AS stop, b.d, [a.id, b.id] AS ids, a.dep, b.arr
  FROM f a JOIN f b ON a.d = b.o AND b.d <> a.o AND b.dep >= a.arr + INTERVAL 1 HOUR AND b.dep < a.arr + INTERVAL 24 HOUR
),
every AS (
  SELECT o, d, [id] AS ids, dep, arr FROM f
  UNION ALL
  SELECT o, d, ids, dep, arr FROM two
  UNION ALL
  SELECT a.o, b.d, list_append(a.ids, b.id), a.dep, b.arr
  FROM two a JOIN f b ON a.d = b.o AND b.d NOT IN (a.o, a.stop) AND b.dep >= a.arr + INTERVAL 1 HOUR AND b.dep < a.arr + INTERVAL 24 HOUR
)
SELECT o AS origin, d AS destination, CAST(dep AS DATE) AS departure_date, CAST(len(ids) AS INTEGER) AS n_flights, ids AS flight_ids, dep AS departure, arr AS arrival
FROM every
QUALIFY row_number() OVER (PARTITION BY o, d, CAST(dep AS DATE) ORDER BY arr - dep, len(ids), dep, ids) = 1
