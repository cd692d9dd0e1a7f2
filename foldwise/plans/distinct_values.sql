-- Value domain of each categorical column with row counts; NULL is one value.
SELECT 'pclass' AS "column", CAST(pclass AS VARCHAR) AS value, count(*) AS total FROM passengers GROUP BY 2
UNION ALL SELECT 'sex', sex, count(*) FROM passengers GROUP BY 2
UNION ALL SELECT 'sibsp', CAST(sibsp AS VARCHAR), count(*) FROM passengers GROUP BY 2
UNION ALL SELECT 'parch', CAST(parch AS VARCHAR), count(*) FROM passengers GROUP BY 2
UNION ALL SELECT 'embarked', embarked, count(*) FROM passengers GROUP BY 2
