-- Missing fares of new passengers from the labelled donor with the greatest id in
-- the same class, else overall.
WITH latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY passenger_id
                ORDER BY recorded_at DESC, voyage_id DESC, pclass DESC, name DESC, sex DESC NULLS LAST,
                age DESC NULLS LAST, sibsp DESC, parch DESC, ticket DESC, fare DESC NULLS LAST,
                cabin DESC NULLS LAST, embarked DESC NULLS LAST, departs_at DESC,
                survived DESC NULLS LAST) AS rn FROM passengers) WHERE rn = 1),
donors AS (SELECT passenger_id, pclass, fare FROM latest WHERE fare IS NOT NULL AND NOT isnan(fare)),
by_class AS (SELECT pclass, arg_max(fare, passenger_id) AS f FROM donors GROUP BY pclass),
overall AS (SELECT arg_max(fare, passenger_id) AS f FROM donors),
rows AS (SELECT DISTINCT passenger_id, pclass, fare FROM new_passengers)
SELECT r.passenger_id, r.pclass, r.fare,
       CASE WHEN r.fare IS NULL OR isnan(r.fare) THEN coalesce(b.f, o.f) ELSE r.fare END AS filled_fare
FROM rows r LEFT JOIN by_class b USING (pclass), overall o
