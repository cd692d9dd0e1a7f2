"""Profiling jobs over the labelled manifest: what is missing, what values occur,
how values spread and relate, and which cells the tests would reject."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.columns import col, present, valid_age
from foldwise.operators import profiling as prof
from foldwise.plans.manifest import distinct_scoring, labelled_rows, new_passengers, passengers, recode_categories

NUMERIC = ["pclass", "age", "sibsp", "parch", "fare"]
CATEGORICAL = ["pclass", "sex", "sibsp", "parch", "embarked"]


def column_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Type, non-missing count and share of every manifest column."""
    return prof.completeness(passengers(spark, folder))


def distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    """Value domain of each categorical column with row counts, NULL included."""
    return prof.distinct_values(passengers(spark, folder), CATEGORICAL)


def approx_distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct values per column, exact for small domains."""
    return prof.approx_distinct(passengers(spark, folder))


def column_std(spark: SparkSession, folder: str) -> DataFrame:
    """Population standard deviation of each numeric column, sentinels included."""
    return prof.column_std(passengers(spark, folder), NUMERIC)


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pairwise-complete Pearson correlations of the numeric columns and the label."""
    return prof.correlation_matrix(passengers(spark, folder), NUMERIC + ["survived"])


def donor_column(spark: SparkSession, folder: str) -> DataFrame:
    """The complete column most correlated with age, to order the hot-deck fill."""
    return prof.donor_column(passengers(spark, folder), "age",
                             ["pclass", "sibsp", "parch", "fare", "survived"])


def age_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Ten equal-width age bins and the missing count."""
    df = passengers(spark, folder).select(valid_age(col("age")).alias("age"))
    return prof.histogram(df, "age", 10)


def invalid_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Negative or NaN numeric cells, which the chi-squared test rejects."""
    return prof.invalid_cells(passengers(spark, folder), ["passenger_id", "recorded_at"], NUMERIC)


def voyage_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Per voyage: record count and the shares of missing age, fare, cabin and port
    and of late records (written after departure), to spot bad deliveries."""
    df = passengers(spark, folder)
    n = F.count("*")
    return df.groupBy("voyage_id").agg(
        n.alias("total"),
        (F.count_if(~present(col("age"))) / n).alias("missing_age"),
        (F.count_if(~present(col("fare"))) / n).alias("missing_fare"),
        (F.count_if(col("cabin").isNull()) / n).alias("missing_cabin"),
        (F.count_if(col("embarked").isNull()) / n).alias("missing_embarked"),
        (F.count_if(col("recorded_at") > col("departs_at")) / n).alias("late"))


def survival_rate_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Survival rate and passenger count per ticket class and sex over the current
    labelled records, the basic target profile. Passengers whose sex has no code form
    groups of their own."""
    rows = recode_categories(labelled_rows(passengers(spark, folder)))
    survivors = F.sum(col("survived").cast("long"))
    return rows.groupBy("pclass", "sex_code").agg(
        F.count("*").alias("total"), survivors.alias("survivors"),
        (survivors / F.count("*")).alias("rate"))


def scoring_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far passengers awaiting prediction differ from the labelled ones, per feature."""
    old, new = (recode_categories(rows).withColumn("age", valid_age(col("age"))) for rows in (
        labelled_rows(passengers(spark, folder)), distinct_scoring(new_passengers(spark, folder))))
    return prof.distribution_shift(old, new, ["pclass", "sex_code", "age", "sibsp", "parch", "fare", "embarked_code"])
