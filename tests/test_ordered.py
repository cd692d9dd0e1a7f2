import random

import numpy as np
from pyspark.sql import functions as F

from foldwise.operators.ordered import forward_fill, running_sum


def test_forward_fill_small_case(spark):
    rows = [(1, None), (2, 3), (3, None), (4, 5), (5, None)]
    df = spark.createDataFrame(rows, "id long, v int")
    out = {r.id: r.f for r in forward_fill(df, "v", ["id"], "f", partitions=3).collect()}
    assert out == {1: 3, 2: 3, 3: 3, 4: 5, 5: 5}


def test_forward_fill_matches_sequential_model(spark):
    rng = random.Random(7)
    rows = [(i, rng.choice([None, None, None, rng.randint(0, 4)])) for i in range(500)]
    rows[:20] = [(i, None) for i in range(20)]
    df = spark.createDataFrame(rows, "id long, v int")
    out = {r.id: r.f for r in forward_fill(df, "v", ["id"], "f", partitions=7).collect()}
    last, expected = None, {}
    first = next(v for _, v in rows if v is not None)
    for i, v in rows:
        if v is not None:
            last = v
        expected[i] = v if v is not None else (last if last is not None else first)
    assert out == expected


def test_forward_fill_all_null_stays_null(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "id long, v int")
    assert [r.f for r in forward_fill(df, "v", ["id"], "f").collect()] == [None, None]


def test_running_sum_independent_of_partitioning(spark):
    df = spark.range(1000).withColumn("w", (F.col("id") % 3).cast("double"))
    a = {r.id: r.running for r in running_sum(df, ["id"], "w", partitions=1).collect()}
    b = {r.id: r.running for r in running_sum(df, ["id"], "w", partitions=9).collect()}
    assert a == b
    assert a[999] == sum(i % 3 for i in range(1000))


def test_scans_keep_large_ids_beside_nulls(spark):
    big = 2 ** 60 + 1
    df = spark.createDataFrame([(1, big, "a"), (2, None, None), (3, big + 2, "b")], "id long, other long, t string")
    summed = running_sum(df, ["id"], partitions=1).collect()
    assert {r.id: r.other for r in summed} == {1: big, 2: None, 3: big + 2}
    filled = forward_fill(df, "other", ["id"], "f", partitions=2).collect()
    assert {r.id: (r.f, r.t) for r in filled} == {1: (big, "a"), 2: (big, None), 3: (big + 2, "b")}


def test_running_sum_of_weights_of_both_signs(spark):
    w = np.random.default_rng(8).integers(-5, 6, 5000).astype(float)
    rows = spark.createDataFrame([(i, float(x)) for i, x in enumerate(w)], "id long, w double").repartition(7)
    found = {r.id: r.running for r in running_sum(rows, ["id"], "w", partitions=6).collect()}
    assert [found[i] for i in range(5000)] == np.cumsum(w).tolist()
