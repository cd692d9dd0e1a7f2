"""Passenger records over time and travel parties."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwise.functions.columns import col, nan_to_null
from foldwise.plans.manifest import distinct_scoring, latest_records, new_passengers, passengers
from foldwise.sources.storage import checkpoint_stage
from foldwise.sources.tables import StoredTable, scratch_path

#: A group above one row in so many is joined as a broadcast; there are no more such groups.
FREQUENT = 1000


def record_history(rows: DataFrame, key: str = "passenger_id", order: str = "recorded_at") -> DataFrame:
    """Every version of each record, with the time ``valid_to`` at which the next one replaced it
    and the names of the columns ``changed`` since the one before.

    Exact repeats are one version. Of different rows with equal ``key`` and ``order``, the
    greatest counts, as in ``latest_records``. NULL equals NULL and NaN equals NaN."""
    versions = rows.groupBy(col(key), col(order)).agg(F.max(F.struct(*[col(c) for c in rows.columns])).alias("_row")).select("_row.*")
    same = Window.partitionBy(col(key)).orderBy(col(order))
    before = F.lag(F.struct(*[col(c) for c in rows.columns])).over(same)
    versions = versions.withColumns({"valid_to": F.lead(col(order)).over(same), "_before": before})
    differs = [F.when(F.col("_before").isNotNull() & ~col(c).eqNullSafe(F.col("_before")[c]), F.lit(c)) for c in rows.columns if c not in (key, order)]
    return versions.withColumn("changed", F.array_compact(F.array(*differs))).drop("_before")


def as_of(history: DataFrame, time: datetime, order: str = "recorded_at") -> DataFrame:
    """The records as they stood at ``time``: the latest version of each written by then."""
    current = (col(order) <= F.lit(time)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(time)))
    return history.where(current).drop("valid_to", "changed")


def manifest_history(spark: SparkSession, folder: str) -> DataFrame:
    """The history of all labelled passengers' records, written as a table."""
    return checkpoint_stage(record_history(passengers(spark, folder)), scratch_path(spark, "manifest-history"))


def with_group_totals(rows: DataFrame, group: list[str], totals: list) -> DataFrame:
    """Adds aggregates of each row's group and its ``size``.

    Totals are combined before the shuffle. Rows of groups that hold a large part of the table
    meet their totals in a broadcast, all others in an ordinary join."""
    found = StoredTable(rows.groupBy(*group).agg(F.count("*").alias("size"), *totals), "group-totals").rows
    large = F.col("size") * FREQUENT > (found.agg(F.sum("size")).first()[0] or 0)
    often = F.broadcast(found.where(large))
    return rows.join(often, group).unionByName(rows.join(F.broadcast(often.select(group)), group, "left_anti").join(found.where(~large), group))


def party_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per passenger, the number of people on its ticket, the fare per head, and how many of the
    others are known to have survived or not, with their survival rate."""
    columns = ["source", "passenger_id", "voyage_id", "ticket", "fare", "survived"]
    rows = (latest_records(passengers(spark, folder)).withColumn("source", F.lit("train")).select(columns)
            .unionByName(distinct_scoring(new_passengers(spark, folder)).withColumns({"source": F.lit("new"), "survived": F.lit(None).cast("int")}).select(columns)))
    rows = StoredTable(rows, "parties").rows
    party = with_group_totals(rows, ["voyage_id", "ticket"], [F.count("survived").alias("_known"), F.sum("survived").alias("_survived")])
    others = F.col("_known") - F.col("survived").isNotNull().cast("long")
    return party.select("source", "passenger_id", F.col("size").alias("party_size"), (nan_to_null(F.col("fare")) / F.col("size")).alias("fare_per_head"),
                        others.alias("others_known"), F.try_divide(F.col("_survived") - F.coalesce("survived", F.lit(0)), others).alias("others_rate"))
