-- Missing fares of labelled and new passengers take the mean training fare.
WITH m AS (SELECT avg(fare) AS mu FROM passengers WHERE fare IS NOT NULL AND NOT isnan(fare)),
rows AS (SELECT 'train' AS source, passenger_id, fare FROM passengers
         UNION ALL SELECT 'new', passenger_id, fare FROM new_passengers)
SELECT source, passenger_id, fare,
       CASE WHEN fare IS NULL OR isnan(fare) THEN mu ELSE fare END AS filled_fare
FROM rows, m
