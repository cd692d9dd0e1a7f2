-- Five right-closed equal-width age bins over the valid ages of all rows.
WITH v AS (SELECT passenger_id, recorded_at, age,
                  CASE WHEN NOT isnan(age) AND age > 0 AND age <= 100 THEN age END AS a
           FROM passengers),
r AS (SELECT min(a) AS lo, max(a) AS hi FROM v)
SELECT passenger_id, recorded_at, age,
       CASE WHEN a IS NULL THEN NULL ELSE
         (a > lo + 1 * (hi - lo) / 5)::INT + (a > lo + 2 * (hi - lo) / 5)::INT
         + (a > lo + 3 * (hi - lo) / 5)::INT + (a > lo + 4 * (hi - lo) / 5)::INT END AS age_bin
FROM v, r
