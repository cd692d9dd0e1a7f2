WITH sides AS (
  SELECT 'train' AS side, pclass, sex, age, sibsp, parch, fare, embarked
  FROM (SELECT *, row_number() OVER (PARTITION BY passenger_id ORDER BY recorded_at DESC) AS k FROM passengers) WHERE k = 1 AND survived IS NOT NULL
  UNION ALL
  SELECT 'new', pclass, sex, age, sibsp, parch, fare, embarked FROM (SELECT DISTINCT ON (passenger_id) * FROM new_passengers)),
cells AS (
  SELECT side, unnest(['pclass', 'sex_code', 'age', 'sibsp', 'parch', 'fare', 'embarked_code']) AS feature,
         unnest([pclass, CASE sex WHEN 'female' THEN 0 WHEN 'male' THEN 1 END,
                 CASE WHEN NOT isnan(age) AND age > 0 AND age <= 100 THEN age END, sibsp, parch,
                 CASE WHEN NOT isnan(fare) THEN fare END, CASE embarked WHEN 'C' THEN 0 WHEN 'Q' THEN 1 WHEN 'S' THEN 2 END]::DOUBLE[]) AS x
  FROM sides),
counts AS (
  SELECT feature, x, count(*) FILTER (side = 'train') AS a, count(*) FILTER (side = 'new') AS b FROM cells WHERE x IS NOT NULL GROUP BY ALL),
running AS (
  SELECT feature, abs(sum(a) OVER upto / nullif(sum(a) OVER whole, 0) - sum(b) OVER upto / nullif(sum(b) OVER whole, 0)) AS apart
  FROM counts WINDOW upto AS (PARTITION BY feature ORDER BY x), whole AS (PARTITION BY feature)),
apart AS (SELECT feature, max(apart) AS distance FROM running GROUP BY feature)
SELECT feature, count(*) FILTER (side = 'train' AND x IS NULL) / count(*) FILTER (side = 'train') AS missing_train,
       count(*) FILTER (side = 'new' AND x IS NULL) / count(*) FILTER (side = 'new') AS missing_new,
       avg(x) FILTER (side = 'train') AS mean_train, avg(x) FILTER (side = 'new') AS mean_new, any_value(distance) AS distance
FROM cells LEFT JOIN apart USING (feature) GROUP BY feature
