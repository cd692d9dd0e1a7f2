"""Exact percentiles of many groups at once, without sorting a group in one task.

A percentile lies between two neighbours in sorted order. Values are sorted over all tasks,
so a group that holds most of the table spans most of them. One count per task and group
shows which tasks hold the wanted places; only their rows are looked at again.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.functions.columns import col
from foldwise.sources.tables import StoredTable


def group_percentiles(counts: DataFrame, group: Sequence[str], shares: Sequence[float]) -> DataFrame:
    """(group..., percentiles): for each share p the value at place p (n - 1) of the n sorted
    values, interpolated linearly between neighbours.

    ``counts`` holds the group columns, ``value`` and ``n``, how often it occurs. Missing
    values must be left out; a missing group key is a group of its own."""
    keys = [col(k) for k in group]
    rows = counts.select(*keys, "value", "n").repartitionByRange(*keys, F.col("value")).withColumn("_task", F.spark_partition_id())
    rows = StoredTable(rows, "sorted-values").rows.withColumn("_piece", F.struct(*keys, "_task"))

    whole = Window.partitionBy(*keys)
    earlier = whole.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    pieces = rows.groupBy(*keys, "_task", "_piece").agg(F.sum("n").alias("_n")).select(
        "_piece", "_n", F.sum("_n").over(whole).alias("_total"), F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))

    def places(p: float) -> tuple[Column, Column, Column]:
        """The neighbours' places from 0 and how far the wanted place is past the first."""
        exact = F.lit(float(p)) * (F.col("_total") - 1)
        return F.floor(exact), F.ceil(exact), exact - F.floor(exact)

    def holds(first: Column, count: Column, place: Column) -> Column:
        return (first <= place) & (place < first + count)

    wanted = reduce(Column.__or__, [holds(F.col("_before"), F.col("_n"), place) for p in shares for place in places(p)[:2]])
    near = rows.join(pieces.where(wanted).drop("_n"), "_piece")
    upto = F.sum("n").over(Window.partitionBy("_piece").orderBy("value").rowsBetween(Window.unboundedPreceding, 0))
    near = near.withColumn("_first", F.col("_before") + upto - F.col("n"))
    ends = near.groupBy(*keys).agg(F.first("_total").alias("_total"), *[
        F.max(F.when(holds(F.col("_first"), F.col("n"), place), F.col("value"))).alias(f"_{side}{i}")
        for i, p in enumerate(shares) for side, place in zip(("low", "high"), places(p))])
    between = [F.when(F.col(f"_low{i}") == F.col(f"_high{i}"), F.col(f"_low{i}")).otherwise(
        F.col(f"_low{i}") + (F.col(f"_high{i}") - F.col(f"_low{i}")) * places(p)[2]) for i, p in enumerate(shares)]
    return ends.select(*keys, F.array(*between).alias("percentiles"))
