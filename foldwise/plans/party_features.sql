WITH people AS (
  SELECT source, passenger_id, voyage_id, ticket, CASE WHEN isnan(fare) THEN NULL ELSE fare END AS fare, survived
  FROM (SELECT 'train' AS source, *, row_number() OVER (PARTITION BY passenger_id ORDER BY recorded_at DESC) AS k FROM passengers) WHERE k = 1
  UNION ALL
  SELECT DISTINCT 'new', passenger_id, voyage_id, ticket, CASE WHEN isnan(fare) THEN NULL ELSE fare END, NULL FROM new_passengers)
SELECT source, passenger_id, count(*) OVER party AS party_size, fare / count(*) OVER party AS fare_per_head,
       count(survived) OVER party - (survived IS NOT NULL)::INT AS others_known,
       (coalesce(sum(survived) OVER party, 0) - coalesce(survived, 0)) / nullif(count(survived) OVER party - (survived IS NOT NULL)::INT, 0) AS others_rate
FROM people WINDOW party AS (PARTITION BY voyage_id, ticket)
