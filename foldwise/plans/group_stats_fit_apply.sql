-- Per-class fare statistics fitted on labelled rows, attached to all rows.
WITH p AS (SELECT pclass, CASE WHEN isnan(fare) THEN NULL ELSE fare END AS fare FROM passengers),
fit AS (SELECT pclass, avg(fare) AS fare_pclass_mean, var_samp(fare) AS fare_pclass_var,
               max(fare) AS fare_pclass_max, min(fare) AS fare_pclass_min,
               CASE WHEN count(fare) < 3 THEN NULL WHEN min(fare) = max(fare) THEN 0
                    ELSE skewness(fare) END AS fare_pclass_skew,
               quantile_cont(fare, 0.5) AS fare_pclass_median,
               quantile_cont(fare, 0.25) AS fare_pclass_q1, quantile_cont(fare, 0.75) AS fare_pclass_q2
        FROM p GROUP BY pclass),
rows AS (SELECT 'train' AS source, passenger_id, pclass FROM passengers
         UNION ALL SELECT 'new', passenger_id, pclass FROM new_passengers)
SELECT rows.source, rows.passenger_id, rows.pclass, fit.* EXCLUDE (pclass)
FROM rows LEFT JOIN fit USING (pclass)
