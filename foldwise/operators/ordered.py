"""Operators that need one global row order, without funnelling rows into one task.

A window with an ORDER BY but no PARTITION BY moves every row into a single
partition. Instead, rows are range-partitioned on the order key (Spark samples
the key, so a hot value is still split by the tie-breaker), each partition is
scanned locally in sorted order, and a small table with one summary row per
partition carries the state across partition boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foldwise.functions.columns import col, nan_to_null
from foldwise.sources.tables import StoredTable


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def _sorted_parts(df: DataFrame, order: Sequence[str], partitions: int | None) -> DataFrame:
    n = _partitions(df, partitions)
    return df.repartitionByRange(n, *[col(c) for c in order]).sortWithinPartitions(*[col(c) for c in order])


def _with_columns(batch: pa.RecordBatch, **columns: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, *columns.values()], [*batch.schema.names, *columns])


def running_sum(df: DataFrame, order: Sequence[str], weight: str | None = None,
                out: str = "running", partitions: int | None = None) -> DataFrame:
    """Adds ``out``: the sum of ``weight`` (1 per row when None) over all rows up to
    and including this one in ``order``. ``order`` must be a total order (end it
    with a unique column) for the result to be deterministic."""
    schema = T.StructType(df.schema.fields + [
        T.StructField("_part", T.IntegerType()), T.StructField("_local", T.DoubleType())])
    wname = weight

    def scan(batches):
        part = TaskContext.get().partitionId()
        carry = 0.0
        for batch in batches:
            w = (batch.column(wname).cast(pa.float64()).to_numpy(zero_copy_only=False) if wname
                 else np.ones(batch.num_rows))
            local = carry + np.cumsum(np.where(np.isnan(w), 0.0, w))
            if len(local):
                carry = float(local[-1])
            yield _with_columns(batch, _part=pa.array(np.full(len(local), part, np.int32)), _local=pa.array(local))

    local = StoredTable(_sorted_parts(df, order, partitions).mapInArrow(scan, schema), "ordered").rows
    each = F.coalesce(nan_to_null(col(weight).cast("double")), F.lit(0.0)) if weight else F.lit(1.0)
    totals = local.groupBy("_part").agg(F.sum(each).alias("_total"))
    offsets = totals.select(
        "_part",
        F.coalesce(F.sum("_total").over(
            Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)
        ).alias("_offset"))
    result = (local.join(F.broadcast(offsets), "_part", "left")
              .withColumn(out, F.col("_local") + F.col("_offset"))
              .drop("_part", "_local", "_offset"))
    return result


def forward_fill(df: DataFrame, value: str, order: Sequence[str], out: str,
                 backfill_leading: bool = True, partitions: int | None = None) -> DataFrame:
    """Adds ``out``: ``value``, or when NULL the nearest earlier non-NULL value in
    ``order``; rows before the first non-NULL value take that first value when
    ``backfill_leading`` is set. ``order`` must be a total order."""
    vtype = df.schema[value].dataType
    schema = T.StructType(df.schema.fields + [
        T.StructField("_part", T.IntegerType()), T.StructField("_seq", T.LongType()),
        T.StructField("_local", vtype)])

    def scan(batches):
        part = TaskContext.get().partitionId()
        last = None
        seq = 0
        for batch in batches:
            n = batch.num_rows
            filled = pc.fill_null_forward(batch.column(value))
            if last is not None:
                filled = pc.fill_null(filled, last)
            if n and filled[n - 1].is_valid:
                last = filled[n - 1]
            yield _with_columns(batch, _part=pa.array(np.full(n, part, np.int32)),
                                _seq=pa.array(np.arange(seq, seq + n)), _local=filled)
            seq += n

    local = StoredTable(_sorted_parts(df, order, partitions).mapInArrow(scan, schema), "ordered").rows
    known = local.filter(col(value).isNotNull())
    per_part = known.groupBy("_part").agg(
        F.max_by(col(value), F.col("_seq")).alias("_last"),
        F.min_by(col(value), F.col("_seq")).alias("_first"))
    # One row per partition, NULL-only partitions included, so that each one
    # receives the last value of the partitions before it.
    summary = local.select("_part").distinct().join(per_part, "_part", "left")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding,
                                                     Window.unboundedFollowing)
    carry_all = summary.select(
        "_part",
        F.last("_last", ignorenulls=True).over(before).alias("_carry"),
        F.first("_first", ignorenulls=True).over(everything).alias("_head"))
    filled = F.coalesce(F.col("_local"), F.col("_carry"))
    if backfill_leading:
        filled = F.coalesce(filled, F.col("_head"))
    return (local.join(F.broadcast(carry_all), "_part", "left")
            .withColumn(out, filled.cast(vtype))
            .drop("_part", "_seq", "_local", "_carry", "_head"))
