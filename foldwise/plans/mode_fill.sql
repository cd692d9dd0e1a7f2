-- Missing port codes take the most frequent training code (lowest on ties).
WITH coded AS (SELECT CASE embarked WHEN 'C' THEN 0 WHEN 'Q' THEN 1 WHEN 'S' THEN 2 END AS code
               FROM passengers),
m AS (SELECT code FROM coded WHERE code IS NOT NULL GROUP BY code
      ORDER BY count(*) DESC, code LIMIT 1),
rows AS (SELECT 'train' AS source, passenger_id, embarked FROM passengers
         UNION ALL SELECT 'new', passenger_id, embarked FROM new_passengers)
SELECT source, passenger_id,
       CASE embarked WHEN 'C' THEN 0 WHEN 'Q' THEN 1 WHEN 'S' THEN 2 END AS embarked_code,
       coalesce(CASE embarked WHEN 'C' THEN 0 WHEN 'Q' THEN 1 WHEN 'S' THEN 2 END, m.code)
         AS filled_code
FROM rows, m
