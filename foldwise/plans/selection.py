"""Selection jobs over the cleaned training table: variance, chi-squared, ANOVA and
mutual-information scores, and the decisions built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.operators import selection as sel
from foldwise.plans.cleaning import clean_checkpoint
from foldwise.plans.manifest import CLEAN_FEATURES

LABEL = "survived"
CODED = ["pclass", "sex_code", "age_bin", "sibsp", "parch", "embarked_code"]
CATEGORICAL = ["pclass", "sex_code", "sibsp", "parch", "embarked_code"]


def variance_filter(spark: SparkSession, folder: str, threshold: float = 0.0099) -> DataFrame:
    """Population variance of each cleaned feature; kept above the threshold."""
    return sel.variance_scores(clean_checkpoint(spark, folder), CLEAN_FEATURES, threshold)


def chi2_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Count-style chi-squared of the coded features against survival."""
    return sel.chi2_scores(clean_checkpoint(spark, folder), CODED, LABEL)


def anova_scores(spark: SparkSession, folder: str) -> DataFrame:
    """One-way ANOVA F of each cleaned feature across survival classes."""
    return sel.anova_scores(clean_checkpoint(spark, folder), CLEAN_FEATURES, LABEL)


def mutual_info_discrete(spark: SparkSession, folder: str) -> DataFrame:
    """Plug-in mutual information of each cleaned feature with survival."""
    return sel.mutual_info_discrete(clean_checkpoint(spark, folder), CODED + ["fare"], LABEL)


def mutual_info_knn(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest-neighbour mutual information of fare with survival."""
    return sel.mutual_info_knn(clean_checkpoint(spark, folder), "fare", LABEL, "passenger_id")


def feature_scores(spark: SparkSession, folder: str) -> DataFrame:
    """One table of variance, chi-squared, ANOVA and discrete MI per feature."""
    clean = clean_checkpoint(spark, folder)
    var = sel.variance_scores(clean, CLEAN_FEATURES).select("feature", "variance")
    chi = sel.chi2_scores(clean, CLEAN_FEATURES, LABEL, allow_negative=True).select(
        "feature", "chi2", F.col("p_value").alias("chi2_p"))
    anova = sel.anova_scores(clean, CLEAN_FEATURES, LABEL).select(
        "feature", "f", F.col("p_value").alias("f_p"))
    mi = sel.mutual_info_discrete(clean, CLEAN_FEATURES, LABEL)
    return var.join(chi, "feature").join(anova, "feature").join(mi, "feature")


def _decide(spark: SparkSession, clean: DataFrame, features: list[str],
            threshold: float | None, ratio: float = 0.1, alpha: float = 0.01) -> DataFrame:
    """Variance filter (when ``threshold`` is set), then MI above ``ratio`` x mean
    MI of the survivors and chi-squared p below ``alpha``; one row per feature."""
    if threshold is None:
        survivors = list(features)
    else:
        var = {r["feature"]: r["kept"] for r in
               sel.variance_scores(clean, features, threshold).collect()}
        survivors = [f for f in features if var[f]]
    mi, pv = {}, {}
    if survivors:
        mi = {r["feature"]: r["mi"] for r in
              sel.mutual_info_discrete(clean, survivors, LABEL).collect()}
        pv = {r["feature"]: r["p_value"] for r in
              sel.chi2_scores(clean, survivors, LABEL).collect()}
    kept = set(sel.select_by_scores(features, {f: f in survivors for f in features}, mi, pv,
                                    ratio, alpha))
    rows = [(f, i, mi.get(f), pv.get(f), f in kept) for i, f in enumerate(features)]
    return spark.createDataFrame(
        rows, "feature string, position int, mi double, p_value double, kept boolean")


def select_features(spark: SparkSession, folder: str) -> DataFrame:
    """Features passing variance, MI above a tenth of the mean and chi-squared."""
    return _decide(spark, clean_checkpoint(spark, folder), CODED, 0.0099)


def key_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Categorical features passing both chi-squared and MI become group keys."""
    decided = _decide(spark, clean_checkpoint(spark, folder), CATEGORICAL, None)
    return decided.select("feature", "mi", "p_value",
                          F.when(F.col("kept"), "key").otherwise("rest").alias("role"))
