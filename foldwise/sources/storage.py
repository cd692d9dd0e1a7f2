"""Durable storage: stage checkpoints, headed CSV files, a versioned current-record
table, validated ingest with quarantine, and the append-only trial log.

Every writer targets a folder it is given; nothing is written to a machine-local
temporary folder, and nothing is deleted except what the same call created.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foldwise.functions.columns import col
from foldwise.sources.tables import FILE_ROWS, exists, list_dirs

# CSV dialect that survives a round trip: RFC 4180 quoting with doubled quotes,
# no trimming, NULL as \N (text that begins with a backslash gets a second one),
# the empty string as "", NaN spelt out, timestamps with microseconds and offset.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\\N",
    "nanValue": "NaN",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
    "multiLine": "true",
    "mode": "FAILFAST",
}


def write_stage(df: DataFrame, path: str) -> None:
    """Writes a stage's table, replacing an earlier copy at ``path``."""
    df.write.mode("overwrite").option("maxRecordsPerFile", FILE_ROWS).parquet(path)


def read_stage(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def checkpoint_stage(df: DataFrame, path: str) -> DataFrame:
    """Writes the stage and returns it as read back, cutting the lineage."""
    write_stage(df, path)
    return read_stage(df.sparkSession, path)


def write_csv(df: DataFrame, path: str) -> None:
    """Headed CSV files (one per partition) that ``read_csv`` reads back exactly."""
    text = {f.name: F.when(col(f.name).startswith("\\"), F.concat(F.lit("\\"), col(f.name))).otherwise(col(f.name))
            for f in df.schema if isinstance(f.dataType, T.StringType)}
    df.withColumns(text).write.mode("overwrite").options(**CSV_OPTIONS, emptyValue='""').csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads headed CSV files with a declared schema, never an inferred one."""
    text = {f.name: F.when(col(f.name).startswith("\\"), F.substring(col(f.name), 2, 2**31 - 1)).otherwise(col(f.name))
            for f in schema if isinstance(f.dataType, T.StringType)}
    return spark.read.schema(schema).options(**CSV_OPTIONS, emptyValue="").csv(path).withColumns(text)


# ---------------------------------------------------------------------------
# Current-record table: each upsert writes a complete new version; readers take
# the newest version that finished (it has a _SUCCESS marker), so a stopped run
# leaves the previous version in force and a rerun produces the same table.


def _versions(spark: SparkSession, table: str) -> list[int]:
    out = []
    for name in list_dirs(spark, table):
        if name.startswith("v=") and name[2:].isdigit() and exists(
                spark, f"{table}/{name}/_SUCCESS"):
            out.append(int(name[2:]))
    return sorted(out)


def read_current(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    versions = _versions(spark, table)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{table}/v={versions[-1]}")


def upsert(spark: SparkSession, table: str, batch: DataFrame,
           merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Merges ``batch`` into the current version of ``table`` with ``merge``
    (which must be idempotent, e.g. latest record per key) and writes the result
    as the next version. Returns the new version as read back."""
    versions = _versions(spark, table)
    current = read_current(spark, table, batch.schema)
    merged = merge(current.unionByName(batch))
    nxt = (versions[-1] + 1) if versions else 1
    path = f"{table}/v={nxt}"
    merged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------------------
# Validated ingest.


@dataclass
class IngestReport:
    valid: DataFrame
    quarantine: DataFrame
    valid_rows: int
    quarantined_rows: int


def first_failed_rule(rules: list[tuple[str, Column]]) -> Column:
    """Name of the first rule (in list order) whose condition is not true."""
    expr = None
    for name, ok in rules:
        bad = ~F.coalesce(ok, F.lit(False))
        expr = F.when(bad, F.lit(name)) if expr is None else expr.when(bad, F.lit(name))
    return expr.otherwise(F.lit(None))


def ingest(rows: DataFrame, rules: list[tuple[str, Column]], table: str) -> IngestReport:
    """Tags every row with its first failed rule and writes valid and quarantined
    rows in one pass, as two partitions of ``table`` (``status=valid`` and
    ``status=quarantine``). Valid rows keep their columns unchanged."""
    spark = rows.sparkSession
    tagged = rows.withColumn("failed_rule", first_failed_rule(rules)).withColumn(
        "status", F.when(F.col("failed_rule").isNull(), "valid").otherwise("quarantine"))
    tagged.write.mode("overwrite").partitionBy("status").parquet(table)
    stored = spark.read.parquet(table)
    valid = stored.filter(F.col("status") == "valid").select(*rows.columns)
    quarantine = stored.filter(F.col("status") == "quarantine").select(*rows.columns,
                                                                       "failed_rule")
    counts = {r["status"]: r["n"] for r in stored.groupBy("status").agg(
        F.count("*").alias("n")).collect()}
    return IngestReport(valid, quarantine, counts.get("valid", 0), counts.get("quarantine", 0))
