-- Pairwise-complete Pearson correlation of every ordered pair of numeric columns.
SELECT 'pclass' AS a, 'pclass' AS b, count(*) AS n,
  CASE WHEN count(*) < 2 OR min(x) = max(x) OR min(y) = max(y) THEN NULL
       WHEN 'pclass' = 'pclass' THEN 1.0 ELSE greatest(-1.0, least(1.0, corr(x, y))) END AS r
FROM (SELECT CASE WHEN isnan(pclass::DOUBLE) THEN NULL ELSE pclass::DOUBLE END AS x, CASE WHEN isnan(pclass::DOUBLE) THEN NULL ELSE pclass::DOUBLE END AS y FROM passengers) WHERE x IS NOT NULL AND y IS NOT NULL
UNION ALL
SELECT 'pclass' AS a, 'age' AS b, count(*) AS n,
  CASE WHEN count(*) < 2 OR min(x) = max(x) OR min(y) = max(y) THEN NULL
       WHEN 'pclass' = 'age' THEN 1.0 ELSE greatest(-1.0, least(1.0, corr(x, y))) END AS r
FROM (SELECT CASE WHEN isnan(pclass::DOUBLE) THEN NULL ELSE pclass::DOUBLE END AS x, CASE WHEN isnan(age::DOUBLE) THEN NULL ELSE age::DOUBLE END AS y FROM passengers) WHERE x IS NOT NULL AND y IS NOT NULL
UNION ALL
SELECT 'pclass' AS a, 'sibsp' AS b, count(*) AS n,
  CASE WHEN count(*) < 2 OR min(x) = max(x) OR min(y) = max(y) THEN NULL
       WHEN 'pclass' = 'sibsp' THEN 1.0 ELSE greatest(-1.0, least(1.0, corr(x, y))) END AS r
FROM (SELECT CASE WHEN isnan(pclass::DOUBLE) THEN NULL ELSE pclass::DOUBLE END AS x, CASE WHEN isnan(sibsp::DOUBLE) THEN NULL ELSE sibsp::DOUBLE END AS y FROM passengers) WHERE x IS NOT NULL AND y IS NOT NULL
UNION ALL
SELECT 'pclass' AS a, 'parch' AS b, count(*) AS n,
  CASE WHEN count(*) < 2 OR min(x) = max(x) OR min(y) = max(y) THEN NULL
       WHEN 'pclass' = 'parch' THEN 1.0 ELSE greatest(-1.0, least(1.0, corr(x, y))) END AS r
FROM (SELECT CASE WHEN isnan(pclass::DOUBLE) THEN NULL ELSE pclass::DOUBLE END AS x, CASE WHEN isnan(parch::DOUBLE) THEN NULL ELSE parch::DOUBLE END AS y FROM passengers) WHERE x IS NOT NULL AND y IS NOT NULL
UNION ALL
SELECT 'pclass' AS a, 'fare' AS b, count(*) AS n,
  CASE WHEN count(*) < 2 OR min(x) = max(x) OR min(y) = max(y) THEN NULL
       WHEN 'pclass' = 'fare' THEN 1.0 ELSE greatest(-1.0, least(1.0, corr(x, y))) END AS r
FROM (SELECT CASE WHEN isnan(pclass::DOUBLE) THEN NULL ELSE pclass::DOUBLE END AS x, CASE WHEN isnan(fare::DOUBLE) THEN NULL ELSE fare::DOUBLE END AS y FROM passengers) WHERE x IS NOT NULL AND y IS NOT NULL
UNION ALL
SELECT 'pclass' AS a, 'survived' AS b, count(*) AS n,
  CASE WHEN count(*) < 2 OR min(x) = max(x) OR min(y) = max(y) THEN NULL
       WHEN 'pclass' = 'survived' THEN 1.0 ELSE greatest(-1.0, least(1.0, corr(x, y))) END AS r
FROM (SELECT CASE WHEN isnan(pclass::DOUBLE) THEN NULL ELSE pclass::DOUBLE END AS x, CASE WHEN isnan(survived::DOUBLE) THEN NULL ELSE survived::DOUBLE END AS y FROM passengers) WHERE x IS NOT NULL AND y IS NOT NULL
UNION ALL
SELECT 'age' AS a, 'pclass' AS b, count(*) AS n,
  CASE WHEN count(*) < 2 OR min(x) = max(x) OR min(y) = max(y) THEN NULL
       WHEN 'age' = 'pclass' THEN 1.0 ELSE greatest(-1.0, least(1.0, corr(x, y))) END AS r
FROM (SELECT CASE WHEN isnan(age::DOUBLE) THEN NULL ELSE age::DOUBLE END AS x, CASE WHEN isnan(pclass::DOUBLE) THEN NULL ELSE pclass::DOUBLE END AS y FROM passengers) WHERE x IS NOT NULL AND y IS NOT NULL
UNION ALL
SELECT 'age' AS a, 'age' AS b, count(*) AS n,
  CASE WHEN count(*) < 2 OR min(x) = max(x) OR min(y) = max(y) THEN NULL
       WHEN 'age' = 'age' THEN 1.0 ELSE greatest(-1.0, least(1.0, corr(x, y))) END AS r
FROM (SELECT CASE WHEN isnan(age::DOUBLE) THEN NULL ELSE age::DOUBLE END AS x, CASE WHEN isnan(age::DOUBLE) THEN NULL ELSE age::DOUBLE END AS y FROM passengers) WHERE x IS NOT NULL AND y IS NOT NULL
UNION ALL
SELECT 'age' AS a, 'sibsp' AS b, count(*) AS n,
  CASE WHEN count(*) < 2 OR min(x) = max(x) OR min(y) = max(y) THEN NULL
       WHEN 'age' = 'sibsp' THEN 1.0 ELSE greatest(-1.0, least(1.0, corr(x, y))) END AS r
FROM (SELECT CASE WHEN isnan(age::DOUBLE) THEN NULL ELSE age::DOUBLE END AS x, CASE WHEN isnan(sibsp::DOUBLE) THEN NULL ELSE sibsp::DOUBLE END AS y FROM passengers) WHERE x IS NOT NULL AND y IS NOT NULL
UNION ALL
SELECT 'age' AS a, 'parch' AS b, count(*) AS n,
  CASE WHEN count(*) < 2 OR min(x) = max(x) OR min(y) = max(y) THEN NULL
       WHEN 'age' = 'parch' THEN 1.0 ELSE greatest(-1.0, least(1.0, corr(x, y))) END AS r
FROM (SELECT CASE WHEN isnan(age::DOUBLE) THEN NULL ELSE age::DOUBLE END AS x, CASE WHEN isnan(parch::DOUBLE) THEN NULL ELSE parch::DOUBLE END AS y FROM passengers) WHERE x IS NOT NULL AND y IS NOT NULL
UNION ALL
SELECT 'age' AS a, 'fare' AS b, count(*) AS n,
  CASE WHEN count(*) < 2 OR min(x) = max(x) OR min(y) = max(y) THEN NULL
       WHEN 'age' = 'fare' THEN 1.0 ELSE greatest(-1.0, least(1.0, corr(x, y))) END AS r
FROM (SELECT CASE WHEN isnan(age::DOUBLE) THEN NULL ELSE age::DOUBLE END AS x, CASE WHEN isnan(fare::DOUBLE) THEN NULL ELSE fare::DOUBLE END AS y FROM passengers) WHERE x IS NOT NULL AND y IS NOT NULL
UNION ALL
SELECT 'age' AS a, 'survived' AS b, count(*) AS n,
  CASE WHEN count(*) < 2 OR min(x) = max(x) OR min(y) = max(y) THEN NULL
       WHEN 'age' = 'survived' THEN 1.0 ELSE greatest(-1.0, least(1.0, corr(x, y))) END AS r
FROM (SELECT CASE WHEN isnan(age::DOUBLE) THEN NULL ELSE age::DOUBLE END AS x, CASE WHEN isnan(survived::DOUBLE) THEN NULL ELSE survived::DOUBLE END AS y FROM passengers) WHERE x IS NOT NULL AND y IS NOT NULL
UNION ALL
SELECT 'sibsp' AS a, 'pclass' AS b, count(*) AS n,
  CASE WHEN count(*) < 2 OR min(x) = max(x) OR min(y) = max(y) THEN NULL
       WHEN 'sibsp' = 'pclass' THEN 1.0 ELSE greatest(-1.0, least(1.0, corr(x, y))) END AS r
FROM (SELECT CASE WHEN isnan(sibsp::DOUBLE) THEN NULL ELSE sibsp::DOUBLE END AS x, CASE WHEN isnan(pclass::DOUBLE) THEN NULL ELSE pclass::DOUBLE END AS y FROM passengers) WHERE x IS NOT NULL AND y IS NOT NULL
UNION ALL
SELECT 'sibsp' AS a, 'age' AS b, count(*) AS n,
  CASE WHEN count(*) < 2 OR min(x) = max(x) OR min(y) = max(y) THEN NULL
       WHEN 'sibsp' = 'age' THEN 1.0 ELSE greatest(-1.0, least(1.0, corr(x, y))) END AS r
FROM (SELECT CASE WHEN isnan(sibsp::DOUBLE) THEN NULL ELSE sibsp::DOUBLE END AS x, CASE WHEN isnan(age::DOUBLE) THEN NULL ELSE age::DOUBLE END AS y FROM passengers) WHERE x IS NOT NULL AND y IS NOT NULL
UNION ALL
SELECT 'sibsp' AS a, 'sibsp' AS b, count(*) AS n,
  CASE WHEN count(*) < 2 OR min(x) = max(x) OR min(y) = max(y) THEN NULL
       WHEN 'sibsp' = 'sibsp' THEN 1.0 ELSE greatest(-1.0, least(1.0, corr(x, y))) END AS r
FROM (SELECT CASE WHEN isnan(sibsp::DOUBLE) THEN NULL ELSE sibsp::DOUBLE END AS x, CASE WHEN isnan(sibsp::DOUBLE) THEN NULL ELSE sibsp::DOUBLE END AS y FROM passengers) WHERE x IS NOT NULL AND y IS NOT NULL
UNION ALL
SELECT 'sibsp' AS a, 'parch' AS b, count(*) AS n,
  CASE WHEN count(*) < 2 OR min(x) = max(x) OR min(y) = max(y) THEN NULL
       WHEN 'sibsp' = 'parch' THEN 1.0 ELSE greatest(-1.0, least(1.0, corr(x, y))) END AS r
FROM (SELECT CASE WHEN isnan(sibsp::DOUBLE) THEN NULL ELSE sibsp::DOUBLE END AS x, CASE WHEN isnan(parch::DOUBLE) THEN NULL ELSE parch::DOUBLE END AS y FROM passengers) WHERE x IS NOT NULL AND y IS NOT NULL
UNION ALL
SELECT 'sibsp' AS a, 'fare' AS b, count(*) AS n,
  CASE WHEN count(*) < 2 OR min(x) = max(x) OR min(y) = max(y) THEN NULL
       WHEN 'sibsp' = 'fare' THEN 1.0 ELSE greatest(-1.0, least(1.0, corr(x, y))) END AS r
FROM (SELECT CASE WHEN isnan(sibsp::DOUBLE) THEN NULL ELSE sibsp::DOUBLE END AS x, CASE WHEN isnan(fare::DOUBLE) THEN NULL ELSE fare::DOUBLE END AS y FROM passengers) WHERE x IS NOT NULL AND y IS NOT NULL
UNION ALL
SELECT 'sibsp' AS a, 'survived' AS b, count(*) AS n,
  CASE WHEN count(*) < 2 OR min(x) = max(x) OR min(y) = max(y) THEN NULL
       WHEN 'sibsp' = 'survived' THEN 1.0 ELSE greatest(-1.0, least(1.0, corr(x, y))) END AS r
FROM (SELECT CASE WHEN isnan(sibsp::DOUBLE) THEN NULL ELSE sibsp::DOUBLE END AS x, CASE WHEN isnan(survived::DOUBLE) THEN NULL ELSE survived::DOUBLE END AS y FROM passengers) WHERE x IS NOT NULL AND y IS NOT NULL
UNION ALL
SELECT 'parch' AS a, 'pclass' AS b, count(*) AS n,
  CASE WHEN count(*) < 2 OR min(x) = max(x) OR min(y) = max(y) THEN NULL
       WHEN 'parch' = 'pclass' THEN 1.0 ELSE greatest(-1.0, least(1.0, corr(x, y))) END AS r
FROM (SELECT CASE WHEN isnan(parch::DOUBLE) THEN NULL ELSE parch::DOUBLE END AS x, CASE WHEN isnan(pclass::DOUBLE) THEN NULL ELSE pclass::DOUBLE END AS y FROM passengers) WHERE x IS NOT NULL AND y IS NOT NULL
UNION ALL
SELECT 'parch' AS a, 'age' AS b, count(*) AS n,
  CASE WHEN count(*) < 2 OR min(x) = max(x) OR min(y) = max(y) THEN NULL
       WHEN 'parch' = 'age' THEN 1.0 ELSE greatest(-1.0, least(1.0, corr(x, y))) END AS r
FROM (SELECT CASE WHEN isnan(parch::DOUBLE) THEN NULL ELSE parch::DOUBLE END AS x, CASE WHEN isnan(age::DOUBLE) THEN NULL ELSE age::DOUBLE END AS y FROM passengers) WHERE x IS NOT NULL AND y IS NOT NULL
UNION ALL
SELECT 'parch' AS a, 'sibsp' AS b, count(*) AS n,
  CASE WHEN count(*) < 2 OR min(x) = max(x) OR min(y) = max(y) THEN NULL
       WHEN 'parch' = 'sibsp' THEN 1.0 ELSE greatest(-1.0, least(1.0, corr(x, y))) END AS r
FROM (SELECT CASE WHEN isnan(parch::DOUBLE) THEN NULL ELSE parch::DOUBLE END AS x, CASE WHEN isnan(sibsp::DOUBLE) THEN NULL ELSE sibsp::DOUBLE END AS y FROM passengers) WHERE x IS NOT NULL AND y IS NOT NULL
UNION ALL
SELECT 'parch' AS a, 'parch' AS b, count(*) AS n,
  CASE WHEN count(*) < 2 OR min(x) = max(x) OR min(y) = max(y) THEN NULL
       WHEN 'parch' = 'parch' THEN 1.0 ELSE greatest(-1.0, least(1.0, corr(x, y))) END AS r
FROM (SELECT CASE WHEN isnan(parch::DOUBLE) THEN NULL ELSE parch::DOUBLE END AS x, CASE WHEN isnan(parch::DOUBLE) THEN NULL ELSE parch::DOUBLE END AS y FROM passengers) WHERE x IS NOT NULL AND y IS NOT NULL
UNION ALL
SELECT 'parch' AS a, 'fare' AS b, count(*) AS n,
  CASE WHEN count(*) < 2 OR min(x) = max(x) OR min(y) = max(y) THEN NULL
       WHEN 'parch' = 'fare' THEN 1.0 ELSE greatest(-1.0, least(1.0, corr(x, y))) END AS r
FROM (SELECT CASE WHEN isnan(parch::DOUBLE) THEN NULL ELSE parch::DOUBLE END AS x, CASE WHEN isnan(fare::DOUBLE) THEN NULL ELSE fare::DOUBLE END AS y FROM passengers) WHERE x IS NOT NULL AND y IS NOT NULL
UNION ALL
SELECT 'parch' AS a, 'survived' AS b, count(*) AS n,
  CASE WHEN count(*) < 2 OR min(x) = max(x) OR min(y) = max(y) THEN NULL
       WHEN 'parch' = 'survived' THEN 1.0 ELSE greatest(-1.0, least(1.0, corr(x, y))) END AS r
FROM (SELECT CASE WHEN isnan(parch::DOUBLE) THEN NULL ELSE parch::DOUBLE END AS x, CASE WHEN isnan(survived::DOUBLE) THEN NULL ELSE survived::DOUBLE END AS y FROM passengers) WHERE x IS NOT NULL AND y IS NOT NULL
UNION ALL
SELECT 'fare' AS a, 'pclass' AS b, count(*) AS n,
  CASE WHEN count(*) < 2 OR min(x) = max(x) OR min(y) = max(y) THEN NULL
       WHEN 'fare' = 'pclass' THEN 1.0 ELSE greatest(-1.0, least(1.0, corr(x, y))) END AS r
FROM (SELECT CASE WHEN isnan(fare::DOUBLE) THEN NULL ELSE fare::DOUBLE END AS x, CASE WHEN isnan(pclass::DOUBLE) THEN NULL ELSE pclass::DOUBLE END AS y FROM passengers) WHERE x IS NOT NULL AND y IS NOT NULL
UNION ALL
SELECT 'fare' AS a, 'age' AS b, count(*) AS n,
  CASE WHEN count(*) < 2 OR min(x) = max(x) OR min(y) = max(y) THEN NULL
       WHEN 'fare' = 'age' THEN 1.0 ELSE greatest(-1.0, least(1.0, corr(x, y))) END AS r
FROM (SELECT CASE WHEN isnan(fare::DOUBLE) THEN NULL ELSE fare::DOUBLE END AS x, CASE WHEN isnan(age::DOUBLE) THEN NULL ELSE age::DOUBLE END AS y FROM passengers) WHERE x IS NOT NULL AND y IS NOT NULL
UNION ALL
SELECT 'fare' AS a, 'sibsp' AS b, count(*) AS n,
  CASE WHEN count(*) < 2 OR min(x) = max(x) OR min(y) = max(y) THEN NULL
       WHEN 'fare' = 'sibsp' THEN 1.0 ELSE greatest(-1.0, least(1.0, corr(x, y))) END AS r
FROM (SELECT CASE WHEN isnan(fare::DOUBLE) THEN NULL ELSE fare::DOUBLE END AS x, CASE WHEN isnan(sibsp::DOUBLE) THEN NULL ELSE sibsp::DOUBLE END AS y FROM passengers) WHERE x IS NOT NULL AND y IS NOT NULL
UNION ALL
SELECT 'fare' AS a, 'parch' AS b, count(*) AS n,
  CASE WHEN count(*) < 2 OR min(x) = max(x) OR min(y) = max(y) THEN NULL
       WHEN 'fare' = 'parch' THEN 1.0 ELSE greatest(-1.0, least(1.0, corr(x, y))) END AS r
FROM (SELECT CASE WHEN isnan(fare::DOUBLE) THEN NULL ELSE fare::DOUBLE END AS x, CASE WHEN isnan(parch::DOUBLE) THEN NULL ELSE parch::DOUBLE END AS y FROM passengers) WHERE x IS NOT NULL AND y IS NOT NULL
UNION ALL
SELECT 'fare' AS a, 'fare' AS b, count(*) AS n,
  CASE WHEN count(*) < 2 OR min(x) = max(x) OR min(y) = max(y) THEN NULL
       WHEN 'fare' = 'fare' THEN 1.0 ELSE greatest(-1.0, least(1.0, corr(x, y))) END AS r
FROM (SELECT CASE WHEN isnan(fare::DOUBLE) THEN NULL ELSE fare::DOUBLE END AS x, CASE WHEN isnan(fare::DOUBLE) THEN NULL ELSE fare::DOUBLE END AS y FROM passengers) WHERE x IS NOT NULL AND y IS NOT NULL
UNION ALL
SELECT 'fare' AS a, 'survived' AS b, count(*) AS n,
  CASE WHEN count(*) < 2 OR min(x) = max(x) OR min(y) = max(y) THEN NULL
       WHEN 'fare' = 'survived' THEN 1.0 ELSE greatest(-1.0, least(1.0, corr(x, y))) END AS r
FROM (SELECT CASE WHEN isnan(fare::DOUBLE) THEN NULL ELSE fare::DOUBLE END AS x, CASE WHEN isnan(survived::DOUBLE) THEN NULL ELSE survived::DOUBLE END AS y FROM passengers) WHERE x IS NOT NULL AND y IS NOT NULL
UNION ALL
SELECT 'survived' AS a, 'pclass' AS b, count(*) AS n,
  CASE WHEN count(*) < 2 OR min(x) = max(x) OR min(y) = max(y) THEN NULL
       WHEN 'survived' = 'pclass' THEN 1.0 ELSE greatest(-1.0, least(1.0, corr(x, y))) END AS r
FROM (SELECT CASE WHEN isnan(survived::DOUBLE) THEN NULL ELSE survived::DOUBLE END AS x, CASE WHEN isnan(pclass::DOUBLE) THEN NULL ELSE pclass::DOUBLE END AS y FROM passengers) WHERE x IS NOT NULL AND y IS NOT NULL
UNION ALL
SELECT 'survived' AS a, 'age' AS b, count(*) AS n,
  CASE WHEN count(*) < 2 OR min(x) = max(x) OR min(y) = max(y) THEN NULL
       WHEN 'survived' = 'age' THEN 1.0 ELSE greatest(-1.0, least(1.0, corr(x, y))) END AS r
FROM (SELECT CASE WHEN isnan(survived::DOUBLE) THEN NULL ELSE survived::DOUBLE END AS x, CASE WHEN isnan(age::DOUBLE) THEN NULL ELSE age::DOUBLE END AS y FROM passengers) WHERE x IS NOT NULL AND y IS NOT NULL
UNION ALL
SELECT 'survived' AS a, 'sibsp' AS b, count(*) AS n,
  CASE WHEN count(*) < 2 OR min(x) = max(x) OR min(y) = max(y) THEN NULL
       WHEN 'survived' = 'sibsp' THEN 1.0 ELSE greatest(-1.0, least(1.0, corr(x, y))) END AS r
FROM (SELECT CASE WHEN isnan(survived::DOUBLE) THEN NULL ELSE survived::DOUBLE END AS x, CASE WHEN isnan(sibsp::DOUBLE) THEN NULL ELSE sibsp::DOUBLE END AS y FROM passengers) WHERE x IS NOT NULL AND y IS NOT NULL
UNION ALL
SELECT 'survived' AS a, 'parch' AS b, count(*) AS n,
  CASE WHEN count(*) < 2 OR min(x) = max(x) OR min(y) = max(y) THEN NULL
       WHEN 'survived' = 'parch' THEN 1.0 ELSE greatest(-1.0, least(1.0, corr(x, y))) END AS r
FROM (SELECT CASE WHEN isnan(survived::DOUBLE) THEN NULL ELSE survived::DOUBLE END AS x, CASE WHEN isnan(parch::DOUBLE) THEN NULL ELSE parch::DOUBLE END AS y FROM passengers) WHERE x IS NOT NULL AND y IS NOT NULL
UNION ALL
SELECT 'survived' AS a, 'fare' AS b, count(*) AS n,
  CASE WHEN count(*) < 2 OR min(x) = max(x) OR min(y) = max(y) THEN NULL
       WHEN 'survived' = 'fare' THEN 1.0 ELSE greatest(-1.0, least(1.0, corr(x, y))) END AS r
FROM (SELECT CASE WHEN isnan(survived::DOUBLE) THEN NULL ELSE survived::DOUBLE END AS x, CASE WHEN isnan(fare::DOUBLE) THEN NULL ELSE fare::DOUBLE END AS y FROM passengers) WHERE x IS NOT NULL AND y IS NOT NULL
UNION ALL
SELECT 'survived' AS a, 'survived' AS b, count(*) AS n,
  CASE WHEN count(*) < 2 OR min(x) = max(x) OR min(y) = max(y) THEN NULL
       WHEN 'survived' = 'survived' THEN 1.0 ELSE greatest(-1.0, least(1.0, corr(x, y))) END AS r
FROM (SELECT CASE WHEN isnan(survived::DOUBLE) THEN NULL ELSE survived::DOUBLE END AS x, CASE WHEN isnan(survived::DOUBLE) THEN NULL ELSE survived::DOUBLE END AS y FROM passengers) WHERE x IS NOT NULL AND y IS NOT NULL
