-- Fare statistics per (ticket class, port); rows without a port belong to no group.
WITH p AS (SELECT pclass, embarked, CASE WHEN isnan(fare) THEN NULL ELSE fare END AS fare
           FROM passengers WHERE embarked IS NOT NULL)
SELECT pclass, embarked,
       avg(fare) AS fare_pclass_embarked_mean, var_samp(fare) AS fare_pclass_embarked_var,
       max(fare) AS fare_pclass_embarked_max, min(fare) AS fare_pclass_embarked_min,
       CASE WHEN count(fare) < 3 THEN NULL WHEN min(fare) = max(fare) THEN 0 ELSE skewness(fare) END
         AS fare_pclass_embarked_skew,
       quantile_cont(fare, 0.5) AS fare_pclass_embarked_median,
       quantile_cont(fare, 0.25) AS fare_pclass_embarked_q1,
       quantile_cont(fare, 0.75) AS fare_pclass_embarked_q2
FROM p GROUP BY pclass, embarked
