SELECT * FROM (VALUES
  ('flights_by_route', true, CAST([] AS VARCHAR[]), true),
  ('flights_by_continent', true, CAST([] AS VARCHAR[]), true),
  ('fleet_usage', true, CAST([] AS VARCHAR[]), true),
  ('fleet_maintenance', true, CAST([] AS VARCHAR[]), true),
  ('revenue_by_route', true, CAST([] AS VARCHAR[]), true),
  ('revenue_by_month', true, CAST([] AS VARCHAR[]), true),
  ('revenue_by_class', true, CAST([] AS VARCHAR[]), true)
) AS v(output, present, missing_columns, ok)
