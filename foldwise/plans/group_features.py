"""Group-feature jobs: per-key statistics of manifest columns, fitted on labelled
passengers and attached to labelled and new passengers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.columns import col, nan_to_null
from foldwise.operators.encoding import fit_ordinal
from foldwise.operators.group_stats import (GroupStatsSpec, fit_group_stats, group_lookup,
                                            transfer_by_key as attach_means, with_extension)
from foldwise.plans.features import CATEGORICAL, choose_keys, cleaned_tables
from foldwise.plans.manifest import distinct_scoring, new_passengers, passengers

FULL_NUMERIC = ["mean", "var", "max", "min", "skew", "median"]


def _nan_free(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.withColumns({c: nan_to_null(col(c)) for c in columns})


def group_stats_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticket class: mean, variance, max, min, skewness and median of age and fare."""
    spec = GroupStatsSpec(keys=["pclass"], numeric=["age", "fare"], quartiles=False)
    return group_lookup(_nan_free(passengers(spark, folder), ["age", "fare"]), spec)


def group_stats_categorical(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticket class: statistics of the sibling and parent counts, with the
    non-missing count and number of distinct values."""
    spec = GroupStatsSpec(keys=["pclass"], categorical=["sibsp", "parch"], quartiles=False)
    return group_lookup(passengers(spark, folder), spec)


def group_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticket class: 25th and 75th percentiles of age and fare."""
    spec = GroupStatsSpec(keys=["pclass"], numeric=["age", "fare"], num_stats=[])
    return group_lookup(_nan_free(passengers(spark, folder), ["age", "fare"]), spec)


def group_stats_multi_key(spark: SparkSession, folder: str) -> DataFrame:
    """Fare statistics and quartiles per (ticket class, port) pair; rows with no
    port belong to no group."""
    spec = GroupStatsSpec(keys=["pclass", "embarked"], numeric=["fare"])
    return group_lookup(_nan_free(passengers(spark, folder), ["fare"]), spec)


def group_stats_extension(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticket class: five base fare statistics and nine second-order features
    computed with the key's own value."""
    spec = GroupStatsSpec(keys=["pclass"], numeric=["fare"], num_stats=["mean", "var", "median"],
                          extension=True)
    lookup = group_lookup(_nan_free(passengers(spark, folder), ["fare"]), spec)
    return lookup.select("pclass", *[col(f"fare_pclass_{s}") for s in
                                     ("mean", "var", "median", "q1", "q2")],
                         *with_extension(lookup, spec, col("pclass")))


def group_stats_own_value(spark: SparkSession, folder: str) -> DataFrame:
    """Each passenger's own fare against the fares of its ticket class, by ratio, difference
    and z-score, for every labelled and new passenger row."""
    train = passengers(spark, folder)
    model = fit_group_stats(train, GroupStatsSpec(keys=["pclass"], numeric=["fare"], extension=True, own_value=True))
    rows = (train.select(F.lit("train").alias("source"), "passenger_id", "pclass", "fare")
            .unionByName(new_passengers(spark, folder).select(F.lit("new").alias("source"), "passenger_id", "pclass", "fare")))
    return model.transform(rows).select(
        "source", "passenger_id", "pclass", "fare_dive1_fare_pclass_mean", "fare_dive2_fare_pclass_median",
        "fare_minus1_fare_pclass_mean", "fare_minus2_fare_pclass_median", "fare_norm_pclass")


def group_stats_fit_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class fare statistics fitted on labelled passengers and attached, under
    the same names, to every labelled and new passenger row."""
    spec = GroupStatsSpec(keys=["pclass"], numeric=["fare"])
    model = fit_group_stats(_nan_free(passengers(spark, folder), ["fare"]), spec)
    rows = passengers(spark, folder).select(F.lit("train").alias("source"), "passenger_id",
                                            "pclass").unionByName(
        new_passengers(spark, folder).select(F.lit("new").alias("source"), "passenger_id",
                                             "pclass"))
    names = [f"fare_pclass_{s}" for s in FULL_NUMERIC + ["q1", "q2"]]
    return model.transform(rows).select("source", "passenger_id", "pclass", *names)


def approx_group_quartiles(spark: SparkSession, folder: str,
                           accuracy: int = 10000) -> DataFrame:
    """Per voyage: the number of fares and approximate quartiles and median, each an
    actual fare within rank error 1/accuracy of the exact one. The sketch merges
    map-side, so a voyage holding a large share of all rows is no hot spot."""
    fare = nan_to_null(col("fare"))
    rows = passengers(spark, folder).select("voyage_id", fare.alias("fare"))
    qs = F.percentile_approx("fare", [0.25, 0.5, 0.75], accuracy)
    out = rows.groupBy("voyage_id").agg(F.count("fare").alias("n"), qs.alias("_q"))
    return out.filter(F.col("n") > 0).select(
        "voyage_id", "n", F.col("_q")[0].alias("fare_q1"), F.col("_q")[1].alias("fare_median"),
        F.col("_q")[2].alias("fare_q3"))


def transfer_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Average age and fare of all labelled records per parent count, attached to new
    passengers by their parent count; counts never seen in training give NULL."""
    train = _nan_free(passengers(spark, folder), ["age", "fare"])
    rows = distinct_scoring(new_passengers(spark, folder)).select("passenger_id", "parch")
    means = train.select("parch", col("age").alias("age_mean"), col("fare").alias("fare_mean"))
    return attach_means(means, rows, ["parch"], ["age_mean", "fare_mean"]).select(
        "passenger_id", "parch", "age_mean", "fare_mean")


def sweep_specs(keys: list[str], numeric: list[str], categorical: list[str],
                extension: bool = False) -> list[GroupStatsSpec]:
    """One spec per key: statistics of the numeric columns and of every other
    categorical column."""
    return [GroupStatsSpec(keys=[k], numeric=list(numeric),
                           categorical=[c for c in categorical if c != k], extension=extension)
            for k in keys]


def group_stats_sweep_frames(train: DataFrame, scoring: DataFrame, keys: list[str],
                             numeric: list[str], categorical: list[str]):
    """Fits one lookup per key on ``train`` and attaches every lookup to both
    tables with chained joins; returns (train, scoring, feature names)."""
    names: list[str] = []
    for model in [fit_group_stats(train, spec) for spec in sweep_specs(keys, numeric, categorical)]:
        train = model.transform(train)
        scoring = model.transform(scoring)
        names += model.feature_names
    return train, scoring, names


def group_stats_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """For every key that the chi-squared and mutual-information tests choose among the
    six categorical columns of the cleaned tables, statistics of fare and of every other
    categorical column, attached to training and scoring rows (tagged by ``source``)."""
    base = cleaned_tables(spark, folder)
    keys = choose_keys(fit_ordinal(base.train, CATEGORICAL).transform(base.train, suffix=""), CATEGORICAL)
    train, scoring, names = group_stats_sweep_frames(base.train, base.scoring, keys, ["fare"], CATEGORICAL)
    return (train.select(F.lit("train").alias("source"), "passenger_id", *names)
            .unionByName(scoring.select(F.lit("new").alias("source"), "passenger_id", *names)))
