-- Per ticket class: 25th and 75th percentiles of age and fare, linear interpolation.
WITH p AS (SELECT pclass, CASE WHEN isnan(age) THEN NULL ELSE age END AS age,
                  CASE WHEN isnan(fare) THEN NULL ELSE fare END AS fare FROM passengers)
SELECT pclass, quantile_cont(age, 0.25) AS age_pclass_q1, quantile_cont(age, 0.75) AS age_pclass_q2,
       quantile_cont(fare, 0.25) AS fare_pclass_q1, quantile_cont(fare, 0.75) AS fare_pclass_q2
FROM p GROUP BY pclass
