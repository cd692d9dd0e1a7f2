"""Intermediate tables in the folder that the cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from foldwise.sources.tables import scratch_path


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a table once under ``spark.checkpoint.dir`` and read it back: its lineage
    ends there, and a lost executor takes none of it along."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
