-- Ten equal-width bins of valid ages plus the missing count.
WITH v AS (SELECT CASE WHEN NOT isnan(age) AND age > 0 AND age <= 100 THEN age END AS a
           FROM passengers),
r AS (SELECT min(a) AS lo, max(a) AS hi, (max(a) - min(a)) / 10 AS w FROM v),
b AS (SELECT range AS bin FROM range(10)),
c AS (SELECT CASE WHEN a IS NULL THEN NULL WHEN w = 0 THEN 0
                  ELSE least(9, floor((a - lo) / w))::INT END AS bin, count(*) AS total
      FROM v, r GROUP BY 1)
SELECT b.bin::INT AS bin, lo + b.bin * w AS lower, lo + (b.bin + 1) * w AS upper,
       coalesce(c.total, 0) AS total
FROM b CROSS JOIN r LEFT JOIN c ON c.bin = b.bin
UNION ALL SELECT NULL, NULL, NULL, total FROM c WHERE bin IS NULL
