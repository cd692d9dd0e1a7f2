"""Cleaning jobs: recoding, binning, the four fill strategies, current records,
validated ingest, and the cleaned training and scoring checkpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.columns import col, present, valid_age
from foldwise.operators.cleaning import (constant_fill as fill_constant, donor_fill as fill_donor,
                                         fit_equal_width, fit_mean, fit_mode, hot_deck_fill as
                                         fill_hot_deck)
from foldwise.plans.manifest import (PORT_CODES, SEX_CODES, distinct_scoring, fit_clean,
                                     latest_records, new_passengers, passengers,
                                     recode_categories as add_codes, select_roles as roles_select)
from foldwise.sources import storage
from foldwise.sources.tables import (PASSENGER_SCHEMA, read_table, scratch_path, shared_dir)

CATEGORICAL = ["pclass", "sex", "sibsp", "parch", "embarked"]


def recode_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Integer codes for sex and port; other values and NULL stay missing."""
    return add_codes(passengers(spark, folder)).select(
        "passenger_id", "recorded_at", "sex_code", "embarked_code")


def _age_edges(rows: DataFrame):
    return fit_equal_width(rows.select(valid_age(col("age")).alias("_age")), "_age", 5)


def age_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Five equal-width right-closed age bins fitted on all rows, coded 0..4."""
    df = passengers(spark, folder)
    edges = _age_edges(df)
    code = edges.code(valid_age(col("age"))) if edges else F.lit(None).cast("int")
    return df.select("passenger_id", "recorded_at", "age", code.alias("age_bin"))


def apply_age_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Training age bins applied to new passengers; ages outside the fitted range
    become missing."""
    edges = _age_edges(passengers(spark, folder))
    rows = distinct_scoring(new_passengers(spark, folder))
    code = edges.code(valid_age(col("age")), guard=True) if edges else F.lit(None).cast("int")
    return rows.select("passenger_id", "age", code.alias("age_bin"))


def hot_deck_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Missing age bins of the current records filled from the nearest earlier
    passenger in passenger_id order (leading gaps from the first later one)."""
    rows = latest_records(passengers(spark, folder))
    edges = _age_edges(rows)
    rows = rows.select("passenger_id", (edges.code(valid_age(col("age"))) if edges
                                        else F.lit(None).cast("int")).alias("age_bin"))
    return fill_hot_deck(rows, "age_bin", ["passenger_id"], "filled_bin")


def donor_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Missing fares of new passengers from the last labelled passenger of the same
    class, else the last labelled passenger."""
    donors = latest_records(passengers(spark, folder)).select("passenger_id", "pclass", "fare")
    rows = distinct_scoring(new_passengers(spark, folder)).select("passenger_id", "pclass", "fare")
    return fill_donor(rows, donors, "fare", "pclass", "passenger_id", "filled_fare").select(
        "passenger_id", "pclass", "fare", "filled_fare")


def _both_sources(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    train = passengers(spark, folder).select(F.lit("train").alias("source"), *columns)
    new = new_passengers(spark, folder).select(F.lit("new").alias("source"), *columns)
    return train.unionByName(new)


def mode_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Missing port codes of labelled and new passengers take the most frequent
    training code."""
    train = add_codes(passengers(spark, folder))
    code = fit_mode(train, "embarked_code")
    rows = add_codes(_both_sources(spark, folder, ["passenger_id", "sex", "embarked"]))
    return rows.select("source", "passenger_id", "embarked_code",
                       F.coalesce(col("embarked_code"), F.lit(code)).cast("int")
                       .alias("filled_code"))


def mean_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Missing fares of labelled and new passengers take the mean training fare."""
    mean = fit_mean(passengers(spark, folder), "fare")
    rows = _both_sources(spark, folder, ["passenger_id", "fare"])
    return rows.select("source", "passenger_id", "fare",
                       F.when(present(col("fare")), col("fare"))
                       .otherwise(F.lit(mean)).cast("double").alias("filled_fare"))


def constant_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Missing measures of the trial log become zero before the analysis."""
    log = read_table(spark, folder, "trial_log")
    return fill_constant(log, ["time", "acc", "pre", "spe", "f1"], 0.0)


def unseen_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Categorical values of new passengers never seen among labelled passengers,
    with the number of their records holding each: what encoders must handle."""
    from foldwise.functions.columns import to_long
    train = to_long(passengers(spark, folder), [], CATEGORICAL, cast="string").filter(
        col("value").isNotNull()).distinct()
    new = to_long(new_passengers(spark, folder), ["passenger_id"], CATEGORICAL,
                  cast="string").filter(col("value").isNotNull())
    counts = new.groupBy("column", "value").agg(F.count("*").alias("total"))
    return counts.join(train, ["column", "value"], "left_anti")


def select_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Checks the declared roles against the schema, drops discarded columns and
    keeps the label; fails when roles and schema disagree."""
    return roles_select(passengers(spark, folder))


def manifest_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Upserts the manifest into a current table holding the latest record of each
    passenger, and returns that table."""
    table = scratch_path(spark, "current-passengers")
    batch = passengers(spark, folder)
    return storage.upsert(spark, table, batch, latest_records)


# Validation rules of the labelled manifest, in the order they are checked.
def manifest_rules():
    age, fare = col("age"), col("fare")
    return [
        ("sex", col("sex").isin(list(SEX_CODES))),
        ("embarked", col("embarked").isNull() | col("embarked").isin(list(PORT_CODES))),
        ("age", age.isNull() | (~F.isnan(age) & (age > 0) & (age <= 100))),
        ("fare", fare.isNull() | (~F.isnan(fare) & (fare >= 0))),
        ("survived", col("survived").isin(0, 1)),
    ]


def ingest_manifest(spark: SparkSession, path: str, table: str) -> storage.IngestReport:
    """Reads manifest files with the declared schema, quarantines invalid rows
    tagged with the first failed rule and writes the valid rows as a table."""
    rows = spark.read.schema(PASSENGER_SCHEMA).parquet(path)
    return storage.ingest(rows, manifest_rules(), table)


def manifest_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Valid rows of the delivered manifest, as written to the clean table."""
    report = ingest_manifest(spark, f"{folder.rstrip('/')}/passengers.parquet",
                             scratch_path(spark, "manifest-ingest"))
    return report.valid


def csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest written as headed CSV and read back with the declared schema."""
    path = scratch_path(spark, "manifest-csv")
    storage.write_csv(passengers(spark, folder), path)
    return storage.read_csv(spark, path, PASSENGER_SCHEMA)


def clean_stage_path(spark: SparkSession, name: str) -> str:
    return f"{shared_dir(spark)}/stages/{name}"


def clean_checkpoint(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned seven-feature training table, written as a stage checkpoint."""
    clean, _ = fit_clean(passengers(spark, folder))
    return storage.checkpoint_stage(clean, scratch_path(spark, "clean"))


def clean_scoring_checkpoint(spark: SparkSession, folder: str) -> DataFrame:
    """New passengers cleaned with the training edges and fill values, written as
    a stage checkpoint."""
    _, model = fit_clean(passengers(spark, folder))
    scoring = model.transform(distinct_scoring(new_passengers(spark, folder)))
    return storage.checkpoint_stage(scoring, scratch_path(spark, "clean-scoring"))


def stage_checkpoint(spark: SparkSession, folder: str) -> DataFrame:
    """The clean stage persisted with its row identity and read back; writing
    again replaces the stored copy."""
    clean, _ = fit_clean(passengers(spark, folder))
    path = clean_stage_path(spark, "clean")
    storage.write_stage(clean, path)
    return storage.read_stage(spark, path)


def cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """The clean training rows, checkpointed, as input to scoring and modelling."""
    return clean_checkpoint(spark, folder)
