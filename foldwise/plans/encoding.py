"""Encoding jobs: ordinal codes, one-hot indicators, crosses, polynomial products
and aligned indicator sets for new passengers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.columns import col, nan_to_null
from foldwise.operators import encoding as enc
from foldwise.plans.manifest import (distinct_scoring, new_passengers, passengers,
                                     recode_categories)

CODE_COLUMNS = ["pclass", "sex_code", "sibsp", "parch", "embarked_code"]


def ordinal_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Training codes 0..k-1 of the sorted categories applied to new passengers;
    unseen values give NULL."""
    model = enc.fit_ordinal(passengers(spark, folder), ["pclass", "sibsp", "parch", "sex",
                                                        "embarked"])
    rows = distinct_scoring(new_passengers(spark, folder))
    return model.transform(rows).select("passenger_id", "pclass_code", "sibsp_code",
                                        "parch_code", "sex_code", "embarked_code")


def one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """Training indicators of class and port applied to new passengers, long."""
    model = enc.fit_one_hot(passengers(spark, folder), ["pclass", "embarked"])
    rows = distinct_scoring(new_passengers(spark, folder)).select("passenger_id", "pclass",
                                                                  "embarked")
    return model.transform_long(rows, ["passenger_id"])


def pair_cross(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of code columns crossed as 'a&b' text, missing as 'nan'."""
    rows = recode_categories(distinct_scoring(new_passengers(spark, folder)))
    return rows.select("passenger_id", *[c.alias(n) for n, c in
                                         enc.pair_crosses(CODE_COLUMNS).items()])


def multi_cross(spark: SparkSession, folder: str) -> DataFrame:
    """All code columns crossed into one text key, missing as 'nan'."""
    rows = recode_categories(distinct_scoring(new_passengers(spark, folder)))
    name, expr = enc.multi_cross(CODE_COLUMNS)
    return rows.select("passenger_id", expr.alias(name))


def pair_polynomial(spark: SparkSession, folder: str) -> DataFrame:
    """Degree-2 and degree-3 products of age and fare without bias or linear terms."""
    rows = distinct_scoring(new_passengers(spark, folder)).select(
        "passenger_id", nan_to_null(col("age")).alias("age"), nan_to_null(col("fare")).alias("fare"))
    return rows.select("passenger_id", *[c.alias(n) for n, c in
                                         enc.pair_polynomial("age", "fare", 3).items()])


def align_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Parent-count indicators encoded separately for each table, aligned to the
    same columns in the same order; the scoring side, long."""
    train_model = enc.OneHotModel(enc.fit_vocabulary(passengers(spark, folder), ["parch"]),
                                  if_binary=False)
    rows = distinct_scoring(new_passengers(spark, folder)).select("passenger_id", "parch")
    new_model = enc.OneHotModel(enc.fit_vocabulary(rows, ["parch"]), if_binary=False)
    names = enc.align_columns(train_model.names, new_model.names)
    return new_model.transform_long(rows, ["passenger_id"], positions=True, names=names)
