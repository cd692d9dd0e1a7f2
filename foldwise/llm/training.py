"""Labelled texts that the classifiers learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """True for the fifth of documents, by a checksum of the id, that models never learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """Up to ``most`` labelled texts outside the held-out fifth, as ``id, text, label``.

    A hash of the id picks them, and equal texts count once, with the label of the smallest id. Rows with a null id, label or
    text are left out.
    """
    rows = labels.select(F.col("doc_id").alias("id"), F.col(label).cast("int").alias("label")).dropna().where(~held_out(F.col("id")))
    rows = rows.dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(most)
    texts = documents.select(F.col("doc_id").alias("id"), "text").dropna()
    found = texts.join(F.broadcast(rows), "id")  # at most ``most`` pairs of numbers
    return found.groupBy("text").agg(F.min(F.struct("id", "label")).alias("first")).select("first.id", "text", "first.label")
