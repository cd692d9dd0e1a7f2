"""Exact nearest vectors by inner product.

Vectors are quantised to integers and kept in blocks of falling length. The longest are
searched first, then levels that grow by a constant factor. After each level a query
knows how long a vector must be to reach its best scores so far, and its search ends where
all that are left are shorter. An orthogonal rotation, from the singular vectors of a
sample, puts most of the length into the first dimensions. A block is scored on these
first; by the Cauchy-Schwarz inequality, the rest of a score is at most the product of
the remaining lengths. Vectors that cannot reach any query's best scores are left out,
the others are scored in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwise.llm.storage import stored
from foldwise.sources.tables import read_table

BLOCK = 2048
#: Rows that the rotation is fitted on. It changes the work, never the result.
SAMPLE = 4096
#: Each level of lengths reaches this many times as far down as the one before.
GROWTH = 16
#: Room for rounding in comparisons of lengths and scores.
SLACK = 1e-9
#: Bound of a query whose places are not all taken yet.
ANY_LENGTH = -1e200


def _quantised(scale: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, norms, vectors, widths = [], [], [], []
            for key, vector in zip(batch.column("id").to_pylist(), batch.column("vector")):
                if vector.is_valid and not vector.values.null_count:
                    x = np.floor(scale * vector.values.to_numpy().astype(np.float64))
                    if np.isfinite(x).all():
                        ids.append(key)
                        norms.append(float(np.sqrt(x @ x)))
                        vectors.append(x.tobytes())
                        widths.append(len(x))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(norms, pa.float64()), pa.array(vectors, pa.binary()), pa.array(widths, pa.int32())],
                                             ["id", "norm", "vector", "width"])
    return run


def _matrix(vectors: list[bytes], width: int) -> np.ndarray:
    """Rows of numbers; shorter vectors end in zeros."""
    return np.frombuffer(b"".join(v.ljust(8 * width, b"\0") for v in vectors), np.float64).reshape(-1, width)


def _blocks(width: int, size: int):
    """Arrow function joining rows, in their order, to blocks of up to ``size`` vectors.
    ``bound`` is that of the first row, ``bounds`` holds them all."""
    def block(rows: list[tuple]) -> pa.RecordBatch:
        ids, bounds, vectors = zip(*rows)
        return pa.RecordBatch.from_arrays(
            [pa.array([bounds[0]], pa.float64()), pa.array([np.array(bounds).tobytes()]), pa.array([np.array(ids, np.int64).tobytes()]),
             pa.array([_matrix(vectors, width).tobytes()])], ["bound", "bounds", "ids", "vectors"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("id", "bound", "vector"))):
                rows.append(row)
                if len(rows) == size:
                    yield block(rows)
                    rows = []
        if rows:
            yield block(rows)
    return run


def _score(width: int, top: int, rotation: np.ndarray):
    """Arrow function scoring a block of vectors for a block of queries: each query's best
    vectors among those that reach its bound, smaller ids first among equals."""
    head = max(1, width // 4)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            queries, ids = (np.frombuffer(row[c], np.int64) for c in ("query_ids", "ids"))
            q, x = (np.frombuffer(row[c], np.float64).reshape(-1, width) for c in ("queries", "vectors"))
            floor = np.frombuffer(row["query_bounds"], np.float64) * np.linalg.norm(q, axis=1)
            floor = (floor - SLACK * (1 + np.abs(floor)))[:, None]
            a, b = q @ rotation, x @ rotation
            reach = a[:, :head] @ b[:, :head].T + np.outer(np.linalg.norm(a[:, head:], axis=1), np.linalg.norm(b[:, head:], axis=1))
            may = np.flatnonzero((reach >= floor).any(axis=0))
            may = may[np.argsort(ids[may], kind="stable")]
            scores = np.where(queries[:, None] == ids[may], -np.inf, q @ x[may].T)
            able = np.flatnonzero(((scores >= floor) & (scores > -np.inf)).any(axis=1))
            best = np.argsort(-scores[able], axis=1, kind="stable")[:, :top]
            found = np.take_along_axis(scores[able], best, axis=1)
            at, rank = np.nonzero((found >= floor[able]) & (found > -np.inf))
            yield pa.RecordBatch.from_arrays([pa.array(queries[able[at]]), pa.array(ids[may[best[at, rank]]]), pa.array(found[at, rank].astype(np.int64))],
                                             ["query_id", "id", "score"])
    return run


def nearest_vectors(vectors: DataFrame, queries: str, top: int = 5, scale: int = 256, id_column: str = "vec_id", vector_column: str = "embedding",
                    block: int = BLOCK) -> DataFrame:
    """The ``top`` other vectors with the highest inner product for each query.

    ``queries`` is an SQL condition on ``id`` that picks the query rows. Components are
    turned into floor(scale * x) first. Returns ``query_id, rank, id, score``, rank from 1,
    ties to the smaller id, and fewer rows where there are fewer vectors. Vectors that are
    null or hold a null or non-finite component take no part, nor do rows without an id;
    shorter vectors count as ending in zeros. Rows that repeat an id are separate vectors,
    but none answers a query of its own id. Other columns are ignored. ``block`` vectors
    are scored at once.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")).where("id IS NOT NULL")
    rows = stored(rows.mapInArrow(_quantised(scale), "id long, norm double, vector binary, width int"), "vectors")
    count, width = rows.agg(F.count("*"), F.coalesce(F.max("width"), F.lit(1))).first()
    sample = _matrix([r[0] for r in rows.select("vector").limit(SAMPLE).collect()], width)
    rotation = np.linalg.svd(sample.T @ sample)[0] if len(sample) else np.eye(width)

    def in_blocks(table: DataFrame, order: Column) -> DataFrame:
        return (table.repartitionByRange(order, "id").sortWithinPartitions(order, "id")
                .mapInArrow(_blocks(width, block), "bound double, bounds binary, ids binary, vectors binary"))

    blocks = stored(in_blocks(rows.withColumn("bound", F.col("norm")), F.desc("bound")), "blocks")
    sizes = takewhile(lambda size: size < count, (block * GROWTH ** k for k in range(64)))
    shares = [1 - size / count for size in sizes]
    ends = rows.agg(F.percentile_approx("norm", shares)).first()[0] if shares else []

    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    best = spark.createDataFrame([], "query_id long, id long, score long, rank int")
    longer = float("inf")
    for shortest in [*sorted(set(ends), reverse=True), 0.0]:
        # A vector must be at least ``bound`` long to reach the query's last place so far.
        last = best.where(F.col("rank") == top).select(F.col("query_id").alias("id"), "score")
        asked = (rows.where(queries).join(last, "id", "left")
                 .withColumn("bound", F.coalesce(F.try_divide("score", "norm"), F.lit(ANY_LENGTH))).where(F.col("bound") <= longer * (1 + SLACK)))
        if asked.isEmpty():
            break
        asked = in_blocks(asked, F.asc("bound")).select(
            F.col("bound").alias("query_bound"), F.col("bounds").alias("query_bounds"), F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))
        level = blocks.where((F.col("bound") >= shortest) & (F.col("bound") < longer))
        found = asked.join(level, F.col("query_bound") <= F.col("bound") * (1 + SLACK)).mapInArrow(_score(width, top, rotation), "query_id long, id long, score long")
        best = stored(best.drop("rank").union(found).withColumn("rank", rank).where(F.col("rank") <= top), "nearest")
        longer = shortest
    return best.select("query_id", "rank", "id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Five nearest embeddings of every fiftieth one."""
    found = nearest_vectors(read_table(spark, folder, "embeddings"), "id % 50 = 0")
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
