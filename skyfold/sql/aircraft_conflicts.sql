-- reads flight_master
merged AS (
  SELECT flight_id, min(airplane) AS airplane, min(departure) AS departure, min(arrival) AS arrival FROM flight_master GROUP BY flight_id
),
known AS (SELECT * FROM merged WHERE airplane IS NOT NULL AND arrival > departure)
SELECT a.airplane, a.flight_id AS first_flight_id, b.flight_id AS second_flight_id, b.departure AS overlap_start, least(a.arrival, b.arrival) AS overlap_end
FROM known a
JOIN known b ON a.airplane = b.airplane AND b.departure < a.arrival
  AND (a.departure < b.departure OR (a.departure = b.departure AND a.flight_id < b.flight_id))
