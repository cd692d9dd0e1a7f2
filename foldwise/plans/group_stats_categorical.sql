-- Per ticket class: statistics of sibsp and parch with non-missing and distinct counts.
SELECT pclass,
       avg(sibsp) AS sibsp_pclass_mean, var_samp(sibsp) AS sibsp_pclass_var,
       max(sibsp) AS sibsp_pclass_max, min(sibsp) AS sibsp_pclass_min,
       quantile_cont(sibsp, 0.5) AS sibsp_pclass_median, count(sibsp) AS sibsp_pclass_count,
       count(DISTINCT sibsp) AS sibsp_pclass_nunique,
       avg(parch) AS parch_pclass_mean, var_samp(parch) AS parch_pclass_var,
       max(parch) AS parch_pclass_max, min(parch) AS parch_pclass_min,
       quantile_cont(parch, 0.5) AS parch_pclass_median, count(parch) AS parch_pclass_count,
       count(DISTINCT parch) AS parch_pclass_nunique
FROM passengers GROUP BY pclass
