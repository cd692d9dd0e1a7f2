"""Joins that stay even when single keys hold much of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys with more than one row in so many are frequent. There are fewer of them than this.
FREQUENT = 1000
#: Parts that the rows of a frequent key are cut into.
PARTS = 64


def join_counted(rows: DataFrame, table: DataFrame, keys: list[str], spread: list[str], total: int) -> DataFrame:
    """Inner join of ``rows`` with ``table``, which has one row per key and counts in ``n`` how
    many of the ``total`` rows hold it.

    The list of frequent keys is broadcast. Their rows are cut into parts by the columns
    ``spread``, and each part meets a copy of the key's row in a task of its own."""
    frequent = F.col("n") > F.lit(total / FREQUENT)
    parts = F.when(frequent, F.sequence(F.lit(0), F.lit(PARTS - 1))).otherwise(F.array(F.lit(0)))
    often = table.where(frequent).select(*keys, F.lit(True).alias("_often"))
    part = F.when(F.col("_often"), F.pmod(F.xxhash64(*spread), F.lit(PARTS)).cast("int")).otherwise(0)
    return (rows.join(F.broadcast(often), keys, "left").withColumn("_part", part).drop("_often")
            .join(table.withColumn("_part", F.explode(parts)), [*keys, "_part"]).drop("_part"))
