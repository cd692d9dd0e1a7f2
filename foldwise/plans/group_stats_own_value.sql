WITH rows AS (
  SELECT 'train' AS source, passenger_id, pclass, CASE WHEN isnan(fare) THEN NULL ELSE fare END AS v FROM passengers
  UNION ALL
  SELECT 'new', passenger_id, pclass, CASE WHEN isnan(fare) THEN NULL ELSE fare END FROM new_passengers),
fit AS (
  SELECT pclass, avg(v) AS mean, quantile_cont(v, 0.5) AS median, var_samp(v) AS var
  FROM rows WHERE source = 'train' GROUP BY pclass)
SELECT source, passenger_id, pclass,
       v / (mean + 1e-5) AS fare_dive1_fare_pclass_mean,
       v / (median + 1e-5) AS fare_dive2_fare_pclass_median,
       v - mean AS fare_minus1_fare_pclass_mean,
       v - median AS fare_minus2_fare_pclass_median,
       (v - mean) / (sqrt(var) + 1e-5) AS fare_norm_pclass
FROM rows LEFT JOIN fit USING (pclass)
