"""Structured Streaming jobs over arriving manifest files and the growing trial log.

Each job reads files with a declared schema, keeps its progress in a checkpoint
folder under the shared directory (so a stop and restart resumes where it left
off, with exactly-once file accounting) and writes through ``foreachBatch`` into
the same tables the batch jobs write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.columns import col
from foldwise.plans.cleaning import manifest_rules
from foldwise.plans.manifest import latest_records
from foldwise.sources import storage
from foldwise.sources.tables import (PASSENGER_SCHEMA, SCORING_SCHEMA, TRIAL_LOG_SCHEMA,
                                     TRIAL_PARAMS, is_file, scratch_path)


def read_files(spark: SparkSession, schema, source: str, max_files: int | None = None):
    """A file stream over ``source``: a folder of parquet files, or one file (then
    its folder is watched for files of that name only)."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_file(spark, source):
        folder, _, name = source.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def _run(writer, checkpoint: str) -> None:
    """Processes everything available now, then stops."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                  max_files: int | None = None) -> None:
    """Validates arriving manifest files as the batch ingest does: valid rows are
    appended under ``table/status=valid``, failures under
    ``table/status=quarantine`` tagged with the first failed rule."""
    rows = read_files(spark, PASSENGER_SCHEMA, source, max_files)
    tagged = rows.withColumn("failed_rule", storage.first_failed_rule(manifest_rules())).withColumn(
        "status", F.when(F.col("failed_rule").isNull(), "valid").otherwise("quarantine"))

    # The file sink logs finished batches, so a batch run again after a stop adds nothing.
    _run(tagged.writeStream.format("parquet").partitionBy("status").option("path", table), checkpoint)


def stream_manifest_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Valid manifest rows ingested by the streaming validator."""
    base = scratch_path(spark, "stream-ingest")
    table = f"{base}/table"
    ingest_stream(spark, f"{folder.rstrip('/')}/passengers.parquet", table, f"{base}/checkpoint")
    stored = spark.read.parquet(table)
    return stored.filter(F.col("status") == "valid").select(*PASSENGER_SCHEMA.fieldNames())


def latest_stream(spark: SparkSession, source: str, table: str, checkpoint: str) -> None:
    """Keeps a current-record table (latest record per passenger) up to date from
    arriving records, late and corrected ones included: each micro-batch is
    merged into the newest version of the table."""
    rows = read_files(spark, PASSENGER_SCHEMA, source)

    def merge(batch: DataFrame, _epoch: int) -> None:
        storage.upsert(batch.sparkSession, table, batch, latest_records)

    _run(rows.writeStream.foreachBatch(merge), checkpoint)


def stream_latest_records(spark: SparkSession, folder: str) -> DataFrame:
    """The current-record table kept by the streaming merge."""
    base = scratch_path(spark, "stream-latest")
    latest_stream(spark, f"{folder.rstrip('/')}/passengers.parquet", f"{base}/table",
                  f"{base}/checkpoint")
    return storage.read_current(spark, f"{base}/table", PASSENGER_SCHEMA)


def score_stream(spark: SparkSession, source: str, nodes: DataFrame, model_id: int,
                 table: str, checkpoint: str) -> None:
    """Scores arriving passengers with a stored forest; repeated records of a
    passenger are dropped with streaming deduplication state, so each passenger
    is predicted once."""
    from foldwise.plans.modeling import FOREST_FEATURES
    from foldwise.operators import boosting as bst
    model = bst.forest_from_nodes(nodes.filter(F.col("model_id") == model_id), FOREST_FEATURES)
    rows = read_files(spark, SCORING_SCHEMA, source).dropDuplicates(["passenger_id"])
    values = {f: col(f).cast("double") for f in FOREST_FEATURES}
    p = bst.sigmoid(model.margin(values))
    scored = rows.select("passenger_id", model.margin(values).alias("margin"), p.alias("probability"),
                         F.when(p > 0.5, 1).otherwise(0).alias("survived"))
    _run(scored.writeStream.format("parquet").option("path", table).outputMode("append"),
         checkpoint)


def stream_score_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """One prediction per arriving new passenger from stored forest 1."""
    from foldwise.sources.tables import read_table
    base = scratch_path(spark, "stream-score")
    nodes = read_table(spark, folder, "forest_nodes").dropDuplicates(["model_id", "tree", "node"])
    score_stream(spark, f"{folder.rstrip('/')}/new_passengers.parquet", nodes, 1,
                 f"{base}/table", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/table").select(
        "passenger_id", "margin", "probability", "survived")


def best_trial_stream(spark: SparkSession, source: str, table: str, checkpoint: str) -> None:
    """Follows the trial log and keeps the best finished trial so far by accuracy
    (ties to the smaller parameters, then the shorter time), with the number of trials
    seen. Torn rows have no accuracy: they count but never win."""
    log = read_files(spark, TRIAL_LOG_SCHEMA, source)
    ranked = F.struct((-F.col("acc")).alias("loss"), *TRIAL_PARAMS, "time", "confusion", "acc", "pre", "spe", "f1")
    best = log.groupBy().agg(F.min(F.when(F.col("acc").isNotNull(), ranked)).alias("best"),
                             F.count("*").alias("trials"))

    def write(batch: DataFrame, _epoch: int) -> None:
        batch.filter("best IS NOT NULL").select("best.*", "trials").drop("loss").write.mode(
            "overwrite").parquet(table)

    _run(best.writeStream.outputMode("complete").foreachBatch(write), checkpoint)


def stream_best_trial(spark: SparkSession, folder: str) -> DataFrame:
    """The best trial of the search so far, by accuracy."""
    base = scratch_path(spark, "stream-best")
    best_trial_stream(spark, f"{folder.rstrip('/')}/trial_log.parquet", f"{base}/table",
                      f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/table").select(*TRIAL_LOG_SCHEMA.fieldNames(), "trials")
