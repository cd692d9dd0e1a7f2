import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from foldwise.operators import boosting as bst
from foldwise.operators.trees import as_lists
from foldwise.plans.modeling import split_rows


def _small(spark):
    return spark.createDataFrame([(i, float(i), y) for i, y in zip([1, 2, 3, 4], [0, 0, 1, 1])],
                                 "id long, x double, y int")


def test_one_tree_small_case(spark):
    params = bst.BoostParams(epoch=1, tree_height=1, feature_ratio=1.0, sample_ratio=1.0)
    model = bst.fit_boost(_small(spark), ["x"], "y", "id", params)
    tree = model.trees[0]
    assert tree[1].feature == "x" and tree[1].threshold == 2.0
    assert tree[1].gain == pytest.approx(1.333324, rel=1e-6)
    assert tree[2].leaf_value == pytest.approx(-0.666662, rel=1e-6)
    assert tree[3].leaf_value == pytest.approx(0.666662, rel=1e-6)
    scored = {r.id: r.probability for r in model.predict(_small(spark)).collect()}
    assert scored[4] == pytest.approx(0.549834, rel=1e-6)


def test_null_goes_right_and_empty_forest(spark):
    params = bst.BoostParams(epoch=1, tree_height=1, feature_ratio=1.0, sample_ratio=1.0)
    model = bst.fit_boost(_small(spark), ["x"], "y", "id", params)
    df = spark.createDataFrame([(9, None), (10, float("nan"))], "id long, x double")
    probs = [r.probability for r in model.predict(df).collect()]
    assert probs == [pytest.approx(0.549834, rel=1e-6)] * 2
    empty = bst.BoostModel([], 0.3, ["x"])
    row = empty.predict(df).first()
    assert row.probability == 0.5 and row.prediction == 0


def test_saved_forest_reloads_to_same_predictions(spark, tmp_path):
    params = bst.BoostParams(epoch=3, tree_height=2, feature_ratio=1.0, sample_ratio=1.0)
    model = bst.fit_boost(_small(spark), ["x"], "y", "id", params)
    path = str(tmp_path / "forest")
    model.save(spark, path)
    again = bst.BoostModel.load(spark, path, ["x"])
    a = [r.margin for r in model.predict(_small(spark)).orderBy("id").collect()]
    b = [r.margin for r in again.predict(_small(spark)).orderBy("id").collect()]
    assert a == pytest.approx(b)


def test_rounds_draw_exact_shares_and_report_every_split(spark):
    rows = spark.createDataFrame([(i, float(i % 9), int(i % 9 > 4), "train" if i < 82 else "validation")
                                  for i in range(100)], "id long, x double, y int, part string")
    seen = []
    params = bst.BoostParams(epoch=3, tree_height=2, feature_ratio=1.0)
    model = bst.fit_boost(rows, ["x"], "y", "id", params, split="part",
                          on_round=lambda k, found, seconds: seen.append((k, seconds, {r.split: r for r in found.collect()})))
    assert model.trees[0][1].cover == pytest.approx(20 * 0.25)  # int(0.25 * 82) rows of weight 0.25
    assert [k for k, _, _ in seen] == [0, 1, 2, 3]
    assert [s for _, s, _ in seen] == sorted(s for _, s, _ in seen)
    first, last = seen[0][2], seen[-1][2]
    assert set(first) == {"train", "validation"}
    assert first["train"].loss == pytest.approx(math.log(2)) and last["train"].loss < math.log(2)
    again = {(r.round): r for r in bst.learning_curves(rows.filter("part = 'validation'"), {7: model}, "y").collect()}
    assert again[3].model_id == 7
    assert again[3].loss == pytest.approx(last["validation"].loss)
    assert again[3].accuracy == pytest.approx(last["validation"].accuracy)


def test_empty_sample_adds_no_tree(spark):
    rows = spark.createDataFrame([(1, 0.0, 1), (2, 1.0, 0)], "id long, x double, y int")
    assert bst.fit_boost(rows, ["x"], "y", "id", bst.BoostParams(epoch=2, feature_ratio=1.0)).trees == []


def test_forest_of_many_nodes_scores_as_routed_by_hand(spark):
    depth, trees = 12, 30  # about 245,000 nodes
    tree = {n: bst.Node(n, 1.0, "x", (n - 2 ** (n.bit_length() - 1) + 0.5) / 2 ** (n.bit_length() - 1), 1.0)
            for n in range(1, 2 ** depth)}
    tree |= {n: bst.Node(n, 1.0, leaf_value=float(n - 2 ** depth)) for n in range(2 ** depth, 2 ** (depth + 1))}
    model = bst.BoostModel([tree] * trees, 0.5, ["x"])
    df = spark.createDataFrame([(1, 0.1), (2, 0.77), (3, None)], "id long, x double")
    got = {r.id: r.margin for r in df.select("id", model.margin().alias("margin")).collect()}
    cells = {1: math.ceil(0.1 * 2 ** depth) - 1, 2: math.ceil(0.77 * 2 ** depth) - 1, 3: 2 ** depth - 1}
    assert got == {k: pytest.approx(0.5 * trees * v) for k, v in cells.items()}


def test_exact_split_sizes(spark):
    df = spark.range(891).withColumnRenamed("id", "rid")
    counts = {r.split: r["count"] for r in split_rows(df, "rid").groupBy("split").count().collect()}
    assert counts == {"train": 712, "validation": 89, "test": 90}


def _sample(rows):
    """Rows (x, residual, weight) of one feature as the split search takes them."""
    x, g, h = (list(c) for c in zip(*rows))
    return pa.table({"x": pa.array(x, pa.float64(), from_pandas=True), "_n": pa.array([1] * len(x), pa.int64()),
                     "_g": pa.array([[v] for v in g], pa.list_(pa.float64())), "_h": pa.array([[v] for v in h], pa.list_(pa.float64()))})


def _by_sorting(x, g, h, quantiles):
    """Candidates and the sums up to them, from running sums over all sorted values."""
    order = np.argsort(x)
    x, g, h = x[order], g[order], h[order]
    last = np.append(x[1:] != x[:-1], True)
    weight, step = np.cumsum(h), h.sum() / (quantiles + 1)
    places = sorted({int(np.flatnonzero(last & (weight > j * step + 1e-5))[0]) for j in range(1, quantiles + 1)})
    return [x[i] for i in places], [g[:i + 1].sum() for i in places]


def test_trees_do_not_depend_on_where_they_are_grown(spark):
    random = np.random.default_rng(6)
    a, b = random.random(6000).round(3), random.integers(0, 4, 6000).astype(float)
    p = random.random((6000, 2))
    y = (a + b / 4 + random.random(6000) > 1).astype(float)[:, None]
    table = pa.table({"a": a, "b": b, "_n": np.ones(6000, np.int64), "_g": as_lists(y - p), "_h": as_lists(p * (1 - p))})
    params = [bst.BoostParams(tree_height=4), bst.BoostParams(tree_height=2, quantiles=13, reg_lambda=0.0, cover=150.0)]
    here, there = (bst.grow_trees(rows, ["a", "b"], [0, 1], params, 6000, [(0.0, 1.0), (0.0, 3.0)])
                   for rows in (table, spark.createDataFrame(table).repartition(4)))
    assert len(here[0]) > 15 and len(here[1]) >= 3
    for trial in (0, 1):
        assert {n: (x.feature, x.threshold) for n, x in here[trial].items()} == {n: (x.feature, x.threshold) for n, x in there[trial].items()}
        assert [x.leaf_value for _, x in sorted(here[trial].items())] == pytest.approx([x.leaf_value for _, x in sorted(there[trial].items())])


def test_forest_with_missing_cells_scores_as_routed_by_hand(spark):
    """Every row passes an inner node without feature or threshold to the right; a missing
    leaf value adds nothing; an inner node is known by its children."""
    nodes = spark.createDataFrame(
        [(0, 1, None, 2.0, 4.0, None), (0, 2, None, None, 1.0, 8.0), (0, 3, "x", None, 3.0, None), (0, 6, None, None, 1.0, 16.0), (0, 7, None, None, 2.0, 1.0),
         (1, 1, "x", 5.0, 4.0, None), (1, 2, None, None, 1.0, None), (1, 3, None, None, 1.0, 2.0)],
        "tree int, node int, feature string, threshold double, cover double, leaf_value double").withColumn("gain", F.lit(None).cast("double")).withColumn("learning_rate", F.lit(0.5))
    model = bst.forest_from_nodes(nodes, ["x"])
    rows = spark.createDataFrame([(1, 1.0), (2, 9.0), (3, None)], "id int, x double")
    assert {r.id: r.margin for r in model.predict(rows).collect()} == {1: 0.5, 2: 1.5, 3: 1.5}


def test_only_columns_of_later_rounds_are_stored(spark, monkeypatch):
    stored = []

    class Table(bst.StoredTable):
        def __init__(self, df, *rest):
            stored.append([c for c in df.columns if not c.startswith("_")])
            super().__init__(df, *rest)

    monkeypatch.setattr(bst, "StoredTable", Table)
    names = [f"x{i}" for i in range(12)]
    rows = spark.range(200).select("id", (F.col("id") % 2).cast("int").alias("y"), *[(F.col("id") % (i + 2)).alias(n) for i, n in enumerate(names)])
    params = bst.BoostParams(epoch=2, feature_ratio=0.1, sample_ratio=1.0)
    bst.fit_boost(rows, names, "y", "id", params, checkpoint_every=1)
    assert [set(s) for s in stored] == [{f for r in rounds for f in bst.round_features(names, params, r)} for rounds in ((0, 1), (1,))]


def test_many_forests_grow_alike_in_one_place_and_in_many(spark, monkeypatch):
    rows = spark.range(900).select("id", (F.col("id") * 7919 % 601).cast("double").alias("x"), (F.col("id") % 5).cast("double").alias("z"),
                                   (F.col("id") * 7919 % 601 + 90 * (F.col("id") % 5) > 400).cast("int").alias("y"))
    trials = [bst.BoostParams(epoch=6, tree_height=h, reg_lambda=r, feature_ratio=0.5) for h in (2, 4) for r in (0.0, 1.0)]
    here = bst.fit_forests(rows, ["x", "z"], "y", "id", trials)
    monkeypatch.setattr(bst, "CHUNK", 225 * 4)  # one trial's share of a draw, but not those of all four
    apart = []
    monkeypatch.setattr(bst, "_grown_apart", lambda *given, grow=bst._grown_apart: apart.append(1) or grow(*given))
    there = bst.fit_forests(rows, ["x", "z"], "y", "id", trials)
    assert apart
    for a, b in zip(here, there):
        assert [{n: (x.feature, x.threshold) for n, x in t.items()} for t in a.trees] == [{n: (x.feature, x.threshold) for n, x in t.items()} for t in b.trees]


def test_rounds_on_one_feature_are_not_stored_again(spark, monkeypatch):
    stored = []

    class Table(bst.StoredTable):
        def __init__(self, df, *rest):
            stored.append(df.columns)
            super().__init__(df, *rest)

    monkeypatch.setattr(bst, "StoredTable", Table)
    rows = spark.range(100).select("id", *[(F.col("id") % n).cast("double").alias(f"x{n}") for n in (3, 5, 7)], (F.col("id") % 3 == 1).cast("int").alias("y"))
    seen = []
    model = bst.fit_forests(rows, ["x3", "x5", "x7"], "y", "id", [bst.BoostParams(epoch=14, feature_ratio=0.34, sample_ratio=1.0)],
                            on_round=lambda k, scored, _: k == 14 and seen.extend(r[0] for r in scored.select(F.col("_margins")[0]).collect()))[0]
    assert len(stored) == 1 and len(model.trees) == 14
    assert sorted(seen) == pytest.approx(sorted(r.margin for r in model.predict(rows).collect()))
