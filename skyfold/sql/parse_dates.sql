SELECT
  "id",
  "firstnme",
  "lastname",
  "gender",
  CASE WHEN regexp_full_match("birth_date", '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime("birth_date", '%Y-%m-%d') AS DATE) END AS "birth_date",
  "country",
  "vipcard"
FROM passengers
