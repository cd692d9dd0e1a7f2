import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from foldwise.operators import selection
from foldwise.operators.selection import (anova_scores, chi2_scores, mutual_info_discrete,
                                          mutual_info_knn, variance_scores)


def test_chi2_and_mi_small_case(spark):
    df = spark.createDataFrame([(0, 0), (0, 0), (1, 1), (1, 1)], "x int, y int")
    chi = chi2_scores(df, ["x"], "y").first()
    assert chi.chi2 == pytest.approx(2.0)
    assert chi.p_value == pytest.approx(math.erfc(1.0))
    assert mutual_info_discrete(df, ["x"], "y").first().mi == pytest.approx(math.log(2))


def test_chi2_rejects_negative_values(spark):
    df = spark.createDataFrame([(-1, 0), (1, 1)], "x int, y int")
    with pytest.raises(ValueError):
        chi2_scores(df, ["x"], "y").collect()


def test_anova_constant_and_separated(spark):
    df = spark.createDataFrame([(1.0, 2.0, 0), (1.0, 2.0, 0), (1.0, 3.0, 1), (1.0, 3.0, 1)],
                               "c double, s double, y int")
    rows = {r.feature: r for r in anova_scores(df, ["c", "s"], "y").collect()}
    assert rows["c"].f is None and rows["c"].p_value is None and not rows["c"].kept
    assert rows["s"].f is None and rows["s"].p_value == 0.0


def test_variance_threshold(spark):
    df = spark.createDataFrame([(1.0, 0.0), (1.0, 1.0), (None, 1.0)], "c double, v double")
    rows = {r.feature: r for r in variance_scores(df, ["c", "v"], 0.0).collect()}
    assert not rows["c"].kept and rows["v"].kept


def _brute_force_mi(x, y, k=3):
    """Ross (2014) estimator computed directly over all pairs."""
    from math import log

    def psi(v):
        v = float(v)
        out = 0.0
        while v < 6:
            out -= 1 / v
            v += 1
        inv = 1 / v
        return out + log(v) - inv / 2 - inv ** 2 * (1 / 12 - inv ** 2 * (1 / 120 - inv ** 2 / 252))

    x = np.asarray(x, float)
    y = np.asarray(y)
    classes, counts = np.unique(y, return_counts=True)
    keep = np.isin(y, classes[counts > 1])
    x, y = x[keep], y[keep]
    n = len(x)
    ks, ncs, ms = [], [], []
    for i in range(n):
        same = x[y == y[i]]
        kk = min(k, len(same) - 1)
        d = np.sort(np.abs(same - x[i]))[kk]
        ms.append(np.sum(np.abs(x - x[i]) < d))
        ks.append(kk)
        ncs.append(len(same))
    return max(0.0, psi(n) + np.mean([psi(v) for v in ks]) - np.mean([psi(v) for v in ncs])
               - np.mean([psi(v) for v in ms]))


def test_knn_mutual_information_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    y = rng.integers(0, 2, 300)
    x = rng.normal(size=300) + 1.5 * y
    rows = [(i, float(a), int(b)) for i, (a, b) in enumerate(zip(x, y))]
    df = spark.createDataFrame(rows, "id long, x double, y int")
    got = mutual_info_knn(df, "x", "y", "id", partitions=5).first().mi
    scaled = x / x.std()
    assert got == pytest.approx(_brute_force_mi(scaled, y), abs=0.02)


@pytest.mark.parametrize("rows,tied", [(1500, 0.9), (120_000, 0.99)])
def test_knn_mutual_information_with_most_values_equal(spark, rows, tied):
    rng = np.random.default_rng(9)
    y = rng.integers(0, 2, rows)
    equal = rng.random(rows) < tied
    x = np.where(equal, 7.25, (rng.normal(size=rows) + 2 * y).round(2))
    table = spark.createDataFrame(pd.DataFrame({"id": range(rows), "x": x, "y": y}))
    found = mutual_info_knn(table, "x", "y", "id", partitions=5).first().mi
    if rows < 5000:
        assert found == pytest.approx(_brute_force_mi(x / x.std() + 1e-10 * rng.normal(size=rows), y), abs=0.02)
    else:  # what the untied hundredth tells is below a hundredth of ln 2
        assert 0 <= found < 0.01


def test_knn_neighbours_are_found_across_blocks(spark, monkeypatch):
    rng = np.random.default_rng(4)
    y = rng.integers(0, 2, 200)
    x = rng.normal(size=200) + y
    table = spark.createDataFrame(pd.DataFrame({"id": range(200), "x": x, "y": y}))
    monkeypatch.setattr(selection, "BLOCK", 7)
    found = mutual_info_knn(table, "x", "y", "id", partitions=5)
    assert found.first().mi == pytest.approx(_brute_force_mi(x / x.std(), y), abs=1e-6)


def test_counted_rows_score_as_the_rows_they_stand_for(spark):
    counted = spark.createDataFrame([(1.0, 4.0, 0, 5), (2.0, None, 0, 2), (2.0, 4.5, 1, 7), (5.0, 6.0, 1, 1)], "a double, b double, y int, n int")
    rows = counted.select("*", F.explode(F.sequence(F.lit(1), "n")))
    for score in (lambda df, **w: variance_scores(df, ["a", "b"], **w), lambda df, **w: anova_scores(df, ["a", "b"], "y", **w),
                  lambda df, **w: mutual_info_discrete(df, ["a", "b"], "y", **w)):
        for one, other in zip(score(counted, weight="n").collect(), score(rows).collect()):
            assert tuple(one) == pytest.approx(tuple(other))
