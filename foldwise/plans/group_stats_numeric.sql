-- Per ticket class: mean, sample variance, max, min, bias-corrected skewness and
-- median of age and fare (NaN counts as missing).
WITH p AS (SELECT pclass, CASE WHEN isnan(age) THEN NULL ELSE age END AS age,
                  CASE WHEN isnan(fare) THEN NULL ELSE fare END AS fare FROM passengers)
SELECT pclass,
       avg(age) AS age_pclass_mean, var_samp(age) AS age_pclass_var, max(age) AS age_pclass_max,
       min(age) AS age_pclass_min,
       CASE WHEN count(age) < 3 THEN NULL WHEN min(age) = max(age) THEN 0 ELSE skewness(age) END
         AS age_pclass_skew,
       quantile_cont(age, 0.5) AS age_pclass_median,
       avg(fare) AS fare_pclass_mean, var_samp(fare) AS fare_pclass_var,
       max(fare) AS fare_pclass_max, min(fare) AS fare_pclass_min,
       CASE WHEN count(fare) < 3 THEN NULL WHEN min(fare) = max(fare) THEN 0 ELSE skewness(fare) END
         AS fare_pclass_skew,
       quantile_cont(fare, 0.5) AS fare_pclass_median
FROM p GROUP BY pclass
