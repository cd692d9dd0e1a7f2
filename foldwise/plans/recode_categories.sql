-- Exact-match codes for sex and port.
SELECT passenger_id, recorded_at,
       CASE sex WHEN 'female' THEN 0 WHEN 'male' THEN 1 END AS sex_code,
       CASE embarked WHEN 'C' THEN 0 WHEN 'Q' THEN 1 WHEN 'S' THEN 2 END AS embarked_code
FROM passengers
