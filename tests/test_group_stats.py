import math

import numpy as np
import pandas as pd
import pytest

from foldwise.operators.group_stats import GroupStatsSpec, fit_group_stats, group_lookup, value_counts
from foldwise.operators.percentiles import group_percentiles


def _lookup(spark, values, stats, quartiles=True, numeric=True):
    df = spark.createDataFrame([(1, v) for v in values], "k int, x double")
    spec = GroupStatsSpec(keys=["k"], numeric=["x"] if numeric else [],
                          categorical=[] if numeric else ["x"],
                          num_stats=stats, cat_stats=stats, quartiles=quartiles)
    return group_lookup(df, spec).first().asDict()


def test_small_exact_case(spark):
    row = _lookup(spark, [1.0, 2.0, 4.0, 9.0], ["mean", "var", "median", "skew"])
    assert row["x_k_mean"] == pytest.approx(4)
    assert row["x_k_var"] == pytest.approx(12.666667, rel=1e-6)
    assert row["x_k_median"] == pytest.approx(3)
    assert row["x_k_q1"] == pytest.approx(1.75)
    assert row["x_k_q2"] == pytest.approx(5.25)
    assert row["x_k_skew"] == pytest.approx(1.330938, rel=1e-6)


@pytest.mark.parametrize("values,expected", [([1.0, 1.0, 2.0], 1.732051), ([2.0, 2.0, 2.0], 0.0),
                                             ([1.0, 2.0], None)])
def test_skew_edges(spark, values, expected):
    row = _lookup(spark, values, ["skew"], quartiles=False)
    if expected is None:
        assert row["x_k_skew"] is None
    else:
        assert row["x_k_skew"] == pytest.approx(expected, rel=1e-6, abs=1e-12)


def test_single_value_variance_is_null(spark):
    row = _lookup(spark, [5.0], ["var", "count", "nunique"], quartiles=False, numeric=False)
    assert row["x_k_var"] is None and row["x_k_count"] == 1 and row["x_k_nunique"] == 1


def test_nulls_skipped_and_null_keys_have_no_group(spark):
    df = spark.createDataFrame([(1, 1.0), (1, None), (1, float("nan")), (None, 7.0), (2, None)],
                               "k int, x double")
    spec = GroupStatsSpec(keys=["k"], categorical=["x"], cat_stats=["mean", "count"],
                          quartiles=False)
    model = fit_group_stats(df, spec)
    rows = {r.k: r for r in model.lookup.collect()}
    assert set(rows) == {1, 2}
    assert rows[1].x_k_mean == 1.0 and rows[1].x_k_count == 1
    assert rows[2].x_k_mean is None and rows[2].x_k_count == 0
    attached = model.transform(df).filter("k is null").first()
    assert attached.x_k_mean is None
    assert not math.isnan(rows[1].x_k_mean)


def test_percentiles_equal_sorted_values_with_one_group_holding_most_rows(spark):
    random = np.random.default_rng(2)
    key = np.where(random.random(40_000) < 0.9, 0, random.integers(1, 40, 40_000))
    rows = pd.DataFrame({"k": key, "x": np.where(random.random(40_000) < 0.2, 7.25, random.normal(size=40_000) * 1000)})
    counts = value_counts(spark.createDataFrame(rows).repartition(6), ["k"], ["x"])
    shares = [0.0, 0.25, 0.5, 0.99, 1.0]
    found = {r.k: r.percentiles for r in group_percentiles(counts, ["k", "column"], shares).collect()}
    assert set(found) == set(key)
    for k, values in rows.groupby("k").x:
        assert found[k] == pytest.approx(np.quantile(values, shares).tolist(), rel=1e-12)
