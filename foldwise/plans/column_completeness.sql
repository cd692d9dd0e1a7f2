-- Type, non-missing count and share of every manifest column.
WITH t AS (SELECT count(*) AS n FROM passengers),
c AS (
  SELECT 'passenger_id' AS "column", 'bigint' AS data_type, count(passenger_id) AS non_null FROM passengers
  UNION ALL SELECT 'voyage_id', 'bigint', count(voyage_id) FROM passengers
  UNION ALL SELECT 'pclass', 'int', count(pclass) FROM passengers
  UNION ALL SELECT 'name', 'string', count(name) FROM passengers
  UNION ALL SELECT 'sex', 'string', count(sex) FROM passengers
  UNION ALL SELECT 'age', 'double', count(age) FILTER (WHERE NOT isnan(age)) FROM passengers
  UNION ALL SELECT 'sibsp', 'int', count(sibsp) FROM passengers
  UNION ALL SELECT 'parch', 'int', count(parch) FROM passengers
  UNION ALL SELECT 'ticket', 'string', count(ticket) FROM passengers
  UNION ALL SELECT 'fare', 'double', count(fare) FILTER (WHERE NOT isnan(fare)) FROM passengers
  UNION ALL SELECT 'cabin', 'string', count(cabin) FROM passengers
  UNION ALL SELECT 'embarked', 'string', count(embarked) FROM passengers
  UNION ALL SELECT 'departs_at', 'timestamp', count(departs_at) FROM passengers
  UNION ALL SELECT 'recorded_at', 'timestamp', count(recorded_at) FROM passengers
  UNION ALL SELECT 'survived', 'int', count(survived) FROM passengers)
SELECT "column", data_type, non_null, n AS total, non_null / n AS share FROM c, t
