"""Reading the input tables and locating the shared folder for durable outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Declared schema of a passenger manifest (labelled; the scoring manifest has
# the same columns without ``survived``).
PASSENGER_SCHEMA = T.StructType([
    T.StructField("passenger_id", T.LongType()),
    T.StructField("voyage_id", T.LongType()),
    T.StructField("pclass", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("sex", T.StringType()),
    T.StructField("age", T.DoubleType()),
    T.StructField("sibsp", T.IntegerType()),
    T.StructField("parch", T.IntegerType()),
    T.StructField("ticket", T.StringType()),
    T.StructField("fare", T.DoubleType()),
    T.StructField("cabin", T.StringType()),
    T.StructField("embarked", T.StringType()),
    T.StructField("departs_at", T.TimestampType()),
    T.StructField("recorded_at", T.TimestampType()),
    T.StructField("survived", T.IntegerType()),
])

SCORING_SCHEMA = T.StructType([f for f in PASSENGER_SCHEMA.fields if f.name != "survived"])

TRIAL_PARAMS = ["epoch", "reg_lambda", "gamma", "cover", "learning_rate",
                "quantiles", "tree_height", "feature_ratio", "sample_ratio"]

TRIAL_LOG_SCHEMA = T.StructType([
    T.StructField("epoch", T.IntegerType()),
    T.StructField("reg_lambda", T.IntegerType()),
    T.StructField("gamma", T.IntegerType()),
    T.StructField("cover", T.IntegerType()),
    T.StructField("learning_rate", T.DoubleType()),
    T.StructField("quantiles", T.IntegerType()),
    T.StructField("tree_height", T.IntegerType()),
    T.StructField("feature_ratio", T.DoubleType()),
    T.StructField("sample_ratio", T.DoubleType()),
    T.StructField("time", T.DoubleType()),
    T.StructField("confusion", T.StringType()),
    T.StructField("acc", T.DoubleType()),
    T.StructField("pre", T.DoubleType()),
    T.StructField("spe", T.DoubleType()),
    T.StructField("f1", T.DoubleType()),
])


#: Rows of one file in tables that long work reads again: a file that compresses well is
#: otherwise read by a single task, however many rows it holds.
FILE_ROWS = 200_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a data folder, stored as ``{folder}/{name}.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    Taken from ``spark.checkpoint.dir``. Only a local-mode session without that
    setting gets a fresh temporary folder, which is then recorded on the session.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        path = tempfile.mkdtemp(prefix="foldwise-")
        spark.conf.set("spark.checkpoint.dir", path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique path under the shared folder for one job's output."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


class StoredTable:
    """Rows written once to a new folder of their own under the shared folder. Lineage ends
    there, and a lost executor takes none of it along."""

    def __init__(self, df: DataFrame, label: str, file_rows: int = 0):
        self._spark, self._path = df.sparkSession, scratch_path(df.sparkSession, label)
        df.write.option("maxRecordsPerFile", file_rows).parquet(self._path)
        self.rows = self._spark.read.schema(df.schema).parquet(self._path)

    def remove(self) -> None:
        """Deletes the folder that this object made. Nothing may read its rows any more."""
        path = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._path)
        path.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file rather than a folder, in any file system Spark reads."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(jpath).isFile()


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())
