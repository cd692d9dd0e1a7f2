"""A training corpus from raw documents: clean, deduplicated, decontaminated and packed.

Each stage takes the documents that the one before it kept. All but the last return the
columns of the documents table; the last returns the packed token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm import decontamination, line_dedup, near_duplicates, packing, toxicity
from foldwise.llm.storage import stored
from foldwise.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity grammar lets pass."""
    stems = toxicity.learn_insults(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    scored = toxicity.score_toxicity(docs, stems, carry=("text", "lang", "source", "n_chars"))
    return scored.where("score < 0.5").select(*COLUMNS)


def drop_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that an earlier one holds."""
    left = line_dedup.drop_repeated_lines(docs, carry=("lang", "source"))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    repeated = near_duplicates.near_duplicates(docs).where("NOT kept").select(F.col("id").alias("doc_id"))
    return docs.join(repeated, "doc_id", "left_anti").select(*COLUMNS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = decontamination.find_benchmark_items(docs, read_table(spark, folder, "benchmark"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents with their places in sequences of 2048."""
    return packing.pack(packing.token_pieces(docs, packing.tokenizer_path()))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table, each written before the next one reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
