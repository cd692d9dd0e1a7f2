"""Explaining a stored forest's predictions: how much each feature raised or lowered a margin.

A feature's contribution is its Shapley value over the orders in which features become known.
While a feature is unknown, a row goes both ways at its nodes, weighted by cover. The value of
a tree for every set of known features follows from one walk over its nodes per set, on whole
Arrow batches, and 2^m sets serve all m! orders.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from foldwise.functions.columns import col
from foldwise.operators.trees import Tree, cells_of


def expected_margins(tree: Tree, cells: np.ndarray, features: Sequence[str], known: int, node: int = 1) -> np.ndarray:
    """Expected leaf value of each row of ``cells`` when only the features in the bit set
    ``known`` are. Nodes are read as in ``trees``: without a feature or threshold, every row
    goes to the second child."""
    left, right = 2 * node in tree, 2 * node + 1 in tree
    if node not in tree or not (left or right):
        return np.full(len(cells), (tree[node].leaf_value if node in tree else 0.0) or 0.0)
    test = tree[node]
    if test.feature is None or test.threshold is None:
        return expected_margins(tree, cells, features, known, 2 * node + 1)
    place = features.index(test.feature)
    low, high = (expected_margins(tree, cells, features, known, child) for child in (2 * node, 2 * node + 1))
    if known >> place & 1:
        return np.where(cells[:, place] <= test.threshold, low, high)
    weights = [tree[child].cover if child in tree else 0.0 for child in (2 * node, 2 * node + 1)]
    total = sum(weights)
    return (weights[0] * low + weights[1] * high) / total if total else (low + high) / 2


def contributions(rows: DataFrame, trees: Sequence[Tree], learning_rate: float, features: Sequence[str], id_col: str) -> DataFrame:
    """(id, feature, base, contribution) for every row and feature.

    ``base`` is the margin expected when no feature is known, and it adds up with a row's
    contributions to its margin. Work doubles with each feature, so this is for forests on a
    few features."""
    features, count = list(features), len(features)
    share = [factorial(size) * factorial(count - size - 1) / factorial(count) for size in range(count)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = cells_of(batch, features)
            values = [learning_rate * sum((expected_margins(tree, cells, features, known) for tree in trees), np.zeros(len(cells))) for known in range(1 << count)]
            for i, feature in enumerate(features):
                rise = sum(share[known.bit_count()] * (values[known | 1 << i] - values[known]) for known in range(1 << count) if not known >> i & 1)
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([feature] * len(cells)), pa.array(values[0]), pa.array(rise)], ["id", "feature", "base", "contribution"])

    cells = rows.select(col(id_col).alias("id"), *[col(f).cast("double").alias(f) for f in features])
    kind = rows.schema[id_col].dataType.simpleString()
    return cells.mapInArrow(run, f"id {kind}, feature string, base double, contribution double").withColumnRenamed("id", id_col)
