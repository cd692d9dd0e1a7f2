"""Exact k-means over quantised vectors, with most distances ruled out by bounds.

Every vector keeps its nearest and second nearest centroid, an upper bound on the distance
to the nearest and a lower bound on that to all others. While the bounds stay apart, a round
costs nothing but their update. Otherwise the search starts from the closer of the two
remembered centroids and looks at its neighbours in order of distance. It ends at the first
one outside a ball around that centroid, which shrinks as nearer centroids are found. What
is left is compared in integers, so results do not depend on rounding or on how rows are
dealt to tasks.

Vectors travel in blocks with their bounds; each round replaces the written blocks. Only
sums per centroid reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.sources.tables import StoredTable, read_table

BLOCK = 4096
#: Bounds give way by this share, far above rounding errors, so that they never rule out too much.
SLACK = 1e-12
#: Components below this keep squared distances of long vectors within 64 bits.
LARGEST = 1 << 27

STATE = {"ids": np.int64, "vectors": np.int32, "near": np.int32, "second": np.int32, "upper": np.float64, "lower": np.float64}
STATE_SCHEMA = ", ".join(f"{c} binary" for c in STATE) + ", sums array<long>"


def quantised(vectors: pa.Array, width: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the vectors with ``width`` finite components, and floor(scale * x) of these."""
    right = np.flatnonzero(pc.fill_null(pc.equal(pc.list_value_length(vectors), width), False).to_numpy(zero_copy_only=False))
    cells = vectors.take(pa.array(right)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, width)
    finite = np.isfinite(cells).all(axis=1)
    scaled = np.floor(scale * cells[finite])
    if len(scaled) and np.abs(scaled).max() >= LARGEST:
        raise ValueError(f"components times {scale} must stay below {LARGEST}")
    return right[finite], scaled.astype(np.int32)


def squared(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Exact squared distances between rows."""
    apart = x.astype(np.int64) - y
    return np.einsum("ij,ij->i", apart, apart)


class Search:
    """Nearest centroids of vectors that remember bounds from the last round."""

    def __init__(self, centroids: np.ndarray, before: np.ndarray | None):
        self.centroids, self.count = centroids, len(centroids)
        self.gaps = np.sqrt([squared(centroids, c).astype(np.float64) for c in centroids])
        self.order = np.argsort(self.gaps, axis=1, kind="stable")
        others = self.gaps + np.diag(np.full(self.count, np.inf))
        self.half = others.min(axis=1) / 2 * (1 - SLACK)
        self.moved = np.zeros(self.count) if before is None else np.sqrt(squared(centroids, before).astype(np.float64))
        self.others_moved = np.array([np.delete(self.moved, i).max(initial=0.0) for i in range(self.count)])

    def update(self, x: np.ndarray, near: np.ndarray, second: np.ndarray, upper: np.ndarray, lower: np.ndarray) -> None:
        """Bring the nearest centroids and bounds of vectors ``x`` up to date, in place."""
        upper[:] = (upper + self.moved[near]) * (1 + SLACK)
        lower[:] = lower - np.abs(lower) * SLACK - self.others_moved[near] * (1 + SLACK)
        rows = np.flatnonzero(upper >= np.maximum(lower, self.half[near]))
        exact = squared(x[rows], self.centroids[near[rows]])
        upper[rows] = np.sqrt(exact) * (1 + SLACK)
        left = upper[rows] >= np.maximum(lower[rows], self.half[near[rows]])
        rows, exact = rows[left], exact[left]
        if self.count > 1 and len(rows):
            self._search(rows, exact, x, near, second, upper, lower)

    def _search(self, rows: np.ndarray, exact: np.ndarray, x: np.ndarray, near: np.ndarray, second: np.ndarray, upper: np.ndarray, lower: np.ndarray) -> None:
        one, two = near[rows], second[rows]
        d_one, d_two = exact, squared(x[rows], self.centroids[two])
        swap = (d_two < d_one) | ((d_two == d_one) & (two < one))
        one, two = np.where(swap, two, one), np.where(swap, one, two)
        d_one, d_two = np.where(swap, d_two, d_one), np.where(swap, d_one, d_two)
        start, known, reach = one.copy(), two.copy(), np.sqrt(d_one)
        for centre in np.unique(start).tolist():
            at = np.flatnonzero(start == centre)
            for other in self.order[centre].tolist():
                if other == centre:
                    continue
                at = at[self.gaps[centre, other] <= (reach[at] + np.sqrt(d_two[at])) * (1 + SLACK)]
                if not len(at):
                    break
                new = at[known[at] != other]
                d = squared(x[rows[new]], self.centroids[other])
                first = (d < d_one[new]) | ((d == d_one[new]) & (other < one[new]))
                next_ = ~first & (d < d_two[new])
                up = new[first]
                two[up], d_two[up] = one[up], d_one[up]
                one[up], d_one[up] = other, d[first]
                two[new[next_]], d_two[new[next_]] = other, d[next_]
        near[rows], second[rows] = one, two
        upper[rows], lower[rows] = np.sqrt(d_one) * (1 + SLACK), np.sqrt(d_two) * (1 - SLACK)


def _blocks(width: int, scale: int, count: int):
    """Arrow function joining the vectors that take part to blocks without bounds."""
    def packed(ids: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
        n = len(ids)
        state = {"ids": ids, "vectors": vectors, "near": np.zeros(n, np.int32), "second": np.full(n, min(1, count - 1), np.int32),
                 "upper": np.full(n, np.inf), "lower": np.full(n, -np.inf)}
        return pa.RecordBatch.from_arrays([*(pa.array([state[c].tobytes()]) for c in STATE), pa.array([[]], pa.list_(pa.int64()))], [*STATE, "sums"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors = np.empty(0, np.int64), np.empty((0, width), np.int32)
        for batch in batches:
            right, new = quantised(batch.column("vector"), width, scale)
            ids = np.concatenate([ids, batch.column("id").to_numpy()[right]])
            vectors = np.concatenate([vectors, new])
            while len(ids) >= BLOCK:
                yield packed(ids[:BLOCK], vectors[:BLOCK])
                ids, vectors = ids[BLOCK:], vectors[BLOCK:]
        if len(ids):
            yield packed(ids, vectors)
    return run


def _unpacked(row: dict, width: int) -> dict[str, np.ndarray]:
    state = {c: np.frombuffer(row[c], kind).copy() for c, kind in STATE.items()}
    state["vectors"] = state["vectors"].reshape(-1, width)
    return state


def _round(search: Search, width: int):
    """Arrow function that assigns the vectors of each block and adds them up per centroid."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                state = _unpacked(row, width)
                search.update(*(state[c] for c in ("vectors", "near", "second", "upper", "lower")))
                sums = np.zeros((search.count, width + 1), np.int64)
                for c in np.unique(state["near"]).tolist():
                    mine = state["near"] == c
                    sums[c] = [*state["vectors"][mine].sum(axis=0, dtype=np.int64), mine.sum()]
                yield pa.RecordBatch.from_arrays([*(pa.array([state[c].tobytes()]) for c in STATE), pa.array([sums.ravel()], pa.list_(pa.int64()))], [*STATE, "sums"])
    return run


def _members(search: Search, width: int):
    """Arrow function giving each vector's nearest centroid and squared distance."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                state = _unpacked(row, width)
                search.update(*(state[c] for c in ("vectors", "near", "second", "upper", "lower")))
                distance = squared(state["vectors"], search.centroids[state["near"]])
                yield pa.RecordBatch.from_arrays([pa.array(state["ids"]), pa.array(state["near"]), pa.array(distance)], ["id", "cluster", "distance"])
    return run


def _starts(vectors: DataFrame, width: int, scale: int, clusters: int, seed: int) -> np.ndarray:
    """The vectors that take part with the smallest SHA-256 of ``seed:id``, in this order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            right, found = quantised(batch.column("vector"), width, scale)
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(right)), pa.array([v.tobytes() for v in found], pa.binary())], ["id", "cells"])

    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = vectors.mapInArrow(run, "id long, cells binary").orderBy(place, "cells").limit(clusters).collect()
    return np.array([np.frombuffer(r.cells, np.int32) for r in first], np.int64).reshape(-1, width)


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, width: int = 64, scale: int = 1024, seed: int = 3,
                    id_column: str = "vec_id", vector_column: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """Cluster the vectors that have ``width`` finite components, each turned into floor(scale * x).

    Centroids start as the vectors with the smallest SHA-256 of ``seed:id``. Each round assigns
    every vector to the nearest centroid by squared distance, ties to the smaller number, and
    moves every centroid that has vectors to the floor of their mean, component by component.
    Returns ``id, cluster, distance`` after a last assignment, and the centroids. There are
    fewer centroids where there are fewer vectors, and no rows where there is none. Rows
    without an id take no part; rows that repeat an id are separate vectors. Other columns are
    ignored.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")).where("id IS NOT NULL")
    centroids, before = _starts(rows, width, scale, clusters, seed), None
    if not len(centroids):
        return vectors.sparkSession.createDataFrame([], "id long, cluster int, distance long"), centroids
    state = StoredTable(rows.mapInArrow(_blocks(width, scale, len(centroids)), STATE_SCHEMA), "vectors")
    for _ in range(rounds):
        old, state = state, StoredTable(state.rows.mapInArrow(_round(Search(centroids, before), width), STATE_SCHEMA), "vectors")
        old.remove()
        parts = state.rows.select(F.posexplode("sums").alias("at", "part")).groupBy("at").agg(F.sum("part").alias("sum")).collect()
        sums = np.zeros(len(centroids) * (width + 1), np.int64)
        sums[[r["at"] for r in parts]] = [r["sum"] for r in parts]
        sums = sums.reshape(-1, width + 1)
        before, moved = centroids, sums[:, width] > 0
        centroids = centroids.copy()
        centroids[moved] = sums[moved, :width] // sums[moved, width:]
    return state.rows.mapInArrow(_members(Search(centroids, before), width), "id long, cluster int, distance long"), centroids


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Eight clusters of the embeddings, with the spread of each and digests of the centroids."""
    found, centroids = cluster_vectors(read_table(spark, folder, "embeddings"))
    found = StoredTable(found, "clusters").rows
    spread = {r["cluster"]: r["total"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    numbers = range(max(len(centroids), 1))
    names = [",".join(map(str, c)) for c in centroids.tolist()] or [""]
    return found.select(
        F.col("id").alias("vec_id"), "cluster", "distance",
        F.get(F.array(*[F.lit(spread.get(c, 0)).cast("long") for c in numbers]), "cluster").alias("cluster_inertia"),
        F.lit(sum(spread.values())).cast("long").alias("inertia"),
        F.get(F.array(*[F.sha2(F.lit(n), 256) for n in names]), "cluster").alias("centroid_sha256"))
