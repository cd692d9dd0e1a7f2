import math

import pytest
from pyspark.sql import functions as F

from foldwise.operators.cleaning import equal_width_edges, fit_equal_width, fit_mode
from foldwise.plans.manifest import latest_records


def test_equal_width_bins_small_case(spark):
    df = spark.createDataFrame([(v,) for v in [0.0, 2.0, 2.5, 4.0, 10.0, None]], "x double")
    edges = fit_equal_width(df, "x", 5)
    got = [r.b for r in df.select(edges.code(F.col("x")).alias("b")).collect()]
    assert got == [0, 0, 1, 1, 4, None]


def test_constant_column_lands_in_middle_bin(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    edges = equal_width_edges(3.0, 3.0, 5)
    assert [r.b for r in df.select(edges.code(F.col("x")).alias("b")).collect()] == [2, 2]


def test_guarded_bins_reject_out_of_range(spark):
    edges = equal_width_edges(0.0, 10.0, 5)
    df = spark.createDataFrame([(-5.0,), (10.0,), (10.5,), (0.0,)], "x double")
    got = [r.b for r in df.select(edges.code(F.col("x"), guard=True).alias("b")).collect()]
    assert got == [None, 4, None, 0]


def test_mode_takes_lowest_on_ties(spark):
    df = spark.createDataFrame([(2,), (2,), (1,), (1,), (None,)], "x int")
    assert fit_mode(df, "x") == 1


def test_latest_records_tie_rules(spark):
    # Made-up records: two share the latest timestamp and differ only in fare.
    rows = [(1, "2024-01-01 00:00:00", 5.0), (1, "2024-01-02 00:00:00", 1.0),
            (1, "2024-01-02 00:00:00", float("nan")), (2, "2024-01-01 00:00:00", None),
            (2, "2024-01-01 00:00:00", None)]
    df = spark.createDataFrame(rows, "id long, ts string, fare double").withColumn(
        "ts", F.to_timestamp("ts"))
    out = {r.id: r.fare for r in latest_records(df, "id", "ts").collect()}
    assert math.isnan(out[1]) and out[2] is None
