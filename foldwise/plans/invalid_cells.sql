-- Negative or NaN numeric cells.
SELECT * FROM (
  SELECT passenger_id, recorded_at, 'pclass' AS "column", pclass::DOUBLE AS value FROM passengers
  UNION ALL SELECT passenger_id, recorded_at, 'age', age FROM passengers
  UNION ALL SELECT passenger_id, recorded_at, 'sibsp', sibsp::DOUBLE FROM passengers
  UNION ALL SELECT passenger_id, recorded_at, 'parch', parch::DOUBLE FROM passengers
  UNION ALL SELECT passenger_id, recorded_at, 'fare', fare FROM passengers)
WHERE isnan(value) OR value < 0
