from itertools import permutations

import numpy as np
import pytest

from foldwise.operators.boosting import BoostModel
from foldwise.operators.explaining import contributions, expected_margins
from foldwise.operators.trees import Node
from foldwise.plans.modeling import FOREST_FEATURES, boost_predict, explain_predictions


def test_one_split(spark):
    tree = {1: Node(1, 4.0, "pclass", 2.0), 2: Node(2, 3.0, leaf_value=1.0), 3: Node(3, 1.0, leaf_value=-1.0)}
    rows = spark.createDataFrame([(1, 1, 5.0), (2, 3, None)], "id int, pclass int, age double")
    found = {(r.id, r.feature): (r.base, r.contribution) for r in contributions(rows, [tree], 1.0, ["pclass", "age"], "id").collect()}
    assert found == {(1, "pclass"): (0.5, 0.5), (1, "age"): (0.5, 0.0), (2, "pclass"): (0.5, -1.5), (2, "age"): (0.5, 0.0)}


def test_equals_the_mean_over_all_orders(spark):
    random, features = np.random.default_rng(4), ["a", "b", "c"]
    trees = [{n: Node(n, float(random.integers(1, 9)), *((features[random.integers(3)], random.random()) if n < 8 else (None, None)),
                      leaf_value=random.normal() if n >= 8 else None) for n in range(1, 16)} for _ in range(3)]
    trees[0][2].feature = trees[1][3].threshold = trees[2][9].leaf_value = None
    cells = random.random((20, 3))
    cells[0, 1] = np.nan
    values = {known: 0.3 * sum(expected_margins(t, cells, features, known) for t in trees) for known in range(8)}
    want = np.zeros((20, 3))
    for order in permutations(range(3)):
        known = 0
        for i in order:
            want[:, i] += (values[known | 1 << i] - values[known]) / 6
            known |= 1 << i
    rows = spark.createDataFrame([(i, *map(float, r)) for i, r in enumerate(cells)], "id int, a double, b double, c double")
    margins = {r.id: r.margin for r in BoostModel(trees, 0.3, features).predict(rows).collect()}
    found = contributions(rows, trees, 0.3, features, "id").toPandas().pivot(index="id", columns="feature", values="contribution")
    assert np.allclose(found[features], want)
    assert [values[0][i] + want[i].sum() for i in range(20)] == pytest.approx([margins[i] for i in range(20)])


def test_contributions_add_up_to_the_prediction(spark, sf0001):
    parts = explain_predictions(spark, sf0001).toPandas()
    margins = boost_predict(spark, sf0001).where("model_id = 1").toPandas().set_index("passenger_id").margin
    sums = parts.groupby("passenger_id").agg(base=("base", "first"), rest=("contribution", "sum"), features=("feature", "nunique"))
    assert (sums.features == len(FOREST_FEATURES)).all() and len(sums) == len(margins)
    assert np.allclose((sums.base + sums.rest).sort_index(), margins.sort_index())
