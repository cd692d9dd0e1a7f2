import pytest

from foldwise.operators.profiling import approx_distinct, histogram


def test_approx_distinct_exact_for_small_and_close_for_large(spark):
    rows = [(i, i % 7, float("nan") if i % 50 == 0 else float(i % 90)) for i in range(5000)]
    df = spark.createDataFrame(rows, "big long, small int, x double")
    got = {r.column: r.distinct for r in approx_distinct(df).collect()}
    assert got["small"] == 7
    assert got["x"] == 91  # 90 numbers and NaN counted once
    assert got["big"] == pytest.approx(5000, rel=0.05)


def test_histogram_totals_sum_to_rows(spark):
    df = spark.createDataFrame([(v,) for v in [1.0, 2.0, 2.0, 10.0, None]], "x double")
    rows = histogram(df, "x", 10).collect()
    assert sum(r.total for r in rows) == 5
    assert {r.bin: r.total for r in rows}[None] == 1
    assert {r.bin: r.total for r in rows}[9] == 1
