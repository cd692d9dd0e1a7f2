"""Binary regression trees as node tables, and how Arrow batches of rows pass through them.

The root is node 1; the children of node n are 2n, for values up to the threshold, and
2n + 1, for all others, missing ones included. A node is an inner node when a child of it
exists. Stored trees may have gaps: where an inner node lacks its feature or threshold,
every row goes to 2n + 1; where the child to go to is missing, a row stays; a missing leaf
value adds nothing, and so does a tree without a root.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa


@dataclass
class Node:
    node: int
    cover: float
    feature: str | None = None
    threshold: float | None = None
    gain: float | None = None
    leaf_value: float | None = None


Tree = dict[int, Node]


@dataclass
class Route:
    """A tree as arrays over its nodes in ascending order."""

    nodes: np.ndarray
    depth: int
    feature: np.ndarray  # place of the tested feature in a row of cells
    threshold: np.ndarray
    child: np.ndarray  # where to go when the test fails and when it holds
    leaf: np.ndarray

    def reached(self, cells: np.ndarray) -> np.ndarray:
        """Place among ``nodes`` where each row of ``cells`` ends."""
        rows = np.arange(len(cells))
        at = np.zeros(len(cells), np.int64)
        for _ in range(self.depth):
            holds = cells[rows, self.feature[at]] <= self.threshold[at]  # false for NaN
            at = self.child[at, holds.astype(np.int64)]
        return at


def route(tree: Tree, features: Sequence[str]) -> Route:
    """``tree`` for rows whose cells are ``features``, in this order."""
    place = {f: i for i, f in enumerate(features)}
    nodes = sorted(tree) if 1 in tree else [1]
    at = {n: i for i, n in enumerate(nodes)}
    size = len(nodes)
    out = Route(np.array(nodes), max(nodes).bit_length() - 1, np.zeros(size, np.int64), np.full(size, np.nan),
                np.repeat(np.arange(size)[:, None], 2, axis=1), np.zeros(size))
    for i, n in enumerate(nodes):
        node = tree.get(n, Node(n, 0.0))
        out.leaf[i] = node.leaf_value or 0.0
        out.child[i] = at.get(2 * n + 1, i), at.get(2 * n, i)
        if node.feature is not None and node.threshold is not None:
            out.feature[i], out.threshold[i] = place[node.feature], node.threshold
    return out


def cells_of(batch: pa.RecordBatch | pa.Table, features: Sequence[str]) -> np.ndarray:
    """Rows of numbers, one column per feature, NaN where a value is missing."""
    out = np.empty((batch.num_rows, len(features)))
    for i, f in enumerate(features):
        out[:, i] = batch.column(f).to_numpy(**({"zero_copy_only": False} if isinstance(batch, pa.RecordBatch) else {}))
    return out


def list_rows(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """An Arrow column of equally long lists as one row of numbers per list."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def as_lists(rows: np.ndarray) -> pa.Array:
    """The reverse of ``list_rows``."""
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.ravel()))
