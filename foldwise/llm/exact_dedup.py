"""Exact copies of documents, whatever white space they hold.

A few texts may make up a third of a crawl, and shuffling their copies together would
leave one task with all of them. A Misra-Gries summary names every digest that holds more
than a fixed share of the rows, and perhaps some others. These few groups are counted
exactly, combined before the shuffle, and their results are joined to their rows as a
broadcast. All other groups are small and meet in an ordinary shuffle of digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwise.llm.storage import stored
from foldwise.sources.tables import read_table

WHITE_SPACE = " \t\n\x0b\x0c\r"
#: Groups above this share of all rows are found and kept out of the shuffle. At most
#: 1 / FREQUENT groups are broadcast.
FREQUENT = 0.001


def exact_copies(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose texts are equal once all ASCII white space is deleted.

    Returns one row per row of ``documents``: ``id``, ``keep_id`` (the id of the row that
    stays), ``group_size``, ``kept`` and ``digest``, the lowercase hex SHA-256 of the text
    without white space. The row with the longest text in code points stays, white space
    included; among these the smallest id, with missing ids last. A null text is an empty
    one. Rows that repeat an id are separate rows, and exactly one row of a group is kept.
    Other columns are ignored.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = stored(documents.select(
        F.col(id_column).alias("id"), F.sha2(F.translate(text, WHITE_SPACE, ""), 256).alias("digest"),
        F.length(text).alias("length"), F.monotonically_increasing_id().alias("row")), "digests")
    frequent = F.col("digest").isin(rows.freqItems(["digest"], FREQUENT).first()[0])

    first = F.min(F.struct(-F.col("length"), F.col("id").isNull(), "id", "row"))
    winners = (rows.where(frequent).groupBy("digest").agg(F.count("*").alias("group_size"), first.alias("first"))
               .select("digest", "group_size", F.col("first.id").alias("keep_id"), F.col("first.row").alias("keep_row")))
    many = rows.join(F.broadcast(winners), "digest")

    group = Window.partitionBy("digest")
    ordered = group.orderBy(F.desc("length"), F.asc_nulls_last("id"), "row")
    few = rows.where(~frequent).select(
        "*", F.count("*").over(group).alias("group_size"), F.first("id").over(ordered).alias("keep_id"), F.first("row").over(ordered).alias("keep_row"))
    return many.unionByName(few).select("id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "digest")


def drop_copies(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents, all columns unchanged, without those that ``exact_copies`` does not
    keep. Ids must be distinct; rows without an id stay."""
    gone = exact_copies(documents, id_column, text_column).where("NOT kept").select(F.col("id").alias(id_column))
    return documents.join(gone, id_column, "left_anti")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the copy that stays, the size of its group and its digest."""
    found = exact_copies(read_table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))
