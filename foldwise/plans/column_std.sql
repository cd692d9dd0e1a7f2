-- Population standard deviation of each numeric column over present values.
SELECT 'pclass' AS "column", count(pclass) AS n, stddev_pop(pclass) AS std FROM passengers
UNION ALL SELECT 'age', count(age) FILTER (WHERE NOT isnan(age)),
                 stddev_pop(age) FILTER (WHERE NOT isnan(age)) FROM passengers
UNION ALL SELECT 'sibsp', count(sibsp), stddev_pop(sibsp) FROM passengers
UNION ALL SELECT 'parch', count(parch), stddev_pop(parch) FROM passengers
UNION ALL SELECT 'fare', count(fare) FILTER (WHERE NOT isnan(fare)),
                 stddev_pop(fare) FILTER (WHERE NOT isnan(fare)) FROM passengers
