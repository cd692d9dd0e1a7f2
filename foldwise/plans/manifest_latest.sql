-- Latest record per passenger; ties by whole-row order (NULL lowest, NaN highest).
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY passenger_id ORDER BY recorded_at DESC,
         voyage_id DESC NULLS LAST, pclass DESC NULLS LAST, name DESC NULLS LAST,
         sex DESC NULLS LAST, age DESC NULLS LAST, sibsp DESC NULLS LAST, parch DESC NULLS LAST,
         ticket DESC NULLS LAST, fare DESC NULLS LAST, cabin DESC NULLS LAST,
         embarked DESC NULLS LAST, departs_at DESC NULLS LAST, survived DESC NULLS LAST) AS rn
  FROM passengers) WHERE rn = 1
