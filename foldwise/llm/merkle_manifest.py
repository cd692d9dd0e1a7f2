"""A Merkle tree over a data set, and proofs that climb it.

Every document is a leaf. Each run of 16 nodes has a parent, first within a source, then
over the roots of the sources. The built levels are stored as rows that name their parent.
To check documents, a recursive query starts at the runs of leaves and goes up parent by
parent: it appends the siblings passed on the way and folds the hash of each leaf, changed
or not, into the parent's. Leaves of one run take the same way, so they share a row.

A parent above a large part of all leaves would gather their rows in one task. There are
few such parents, by count, and they are joined as a broadcast in a second climb.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwise.llm.storage import stored
from foldwise.sources.tables import read_table

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
WIDTH = 16
DIGEST = 64
#: Parents above more than one leaf in so many are broadcast; no level has more of them.
BROAD = 512


def digest(*parts: Column) -> Column:
    """SHA-256 of the joined parts as lowercase hex text."""
    return F.sha2(F.concat(*parts), 256)


def sized(value: Column) -> Column:
    """``-`` for null, else the value's length in UTF-8 bytes, a colon and the value."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def numbered(rows: DataFrame, group: list[str], order: list[str], label: str) -> DataFrame:
    """Adds ``nth``, the place of each row in its group from 0, and ``total``, the group's size.

    Rows are sorted over all tasks, so a group of any size may span many of them. Only a
    count per task and group is added up."""
    rows = stored(rows.repartitionByRange(*group, *order).sortWithinPartitions(*group, *order)
                  .withColumns({"_row": F.monotonically_increasing_id(), "_task": F.spark_partition_id()}), label)
    whole = Window.partitionBy(*group)
    before = whole.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    parts = (rows.groupBy(*group, "_task").agg(F.count("*").alias("_count"), F.min("_row").alias("_first"))
             .select(F.struct(*group, "_task").alias("_part"), "_first", F.sum("_count").over(whole).alias("total"),
                     F.coalesce(F.sum("_count").over(before), F.lit(0)).alias("_before")))
    return (rows.withColumn("_part", F.struct(*group, "_task")).join(parts, "_part")
            .withColumn("nth", F.col("_row") - F.col("_first") + F.col("_before")).drop("_part", "_row", "_task", "_first", "_before"))


def _node(above: bool, level: int, source: Column, nth: Column) -> Column:
    """Name of a node: whether it stands above the sources, its level, source and place."""
    return F.struct(F.lit(above).alias("above"), F.lit(level).alias("level"), source.cast("string").alias("source"), nth.cast("long").alias("nth"))


def _parents(level: DataFrame, above: bool, at: int) -> list[DataFrame]:
    """Levels of parents over ``level`` (``source, nth, total, hash, leaves``), until each source
    has one node. ``run`` holds the joined digests of a node's children."""
    out = []
    while (level.agg(F.max("total")).first()[0] or 0) > 1:
        at += 1
        runs = level.where("total > 1").groupBy("source", F.floor(F.col("nth") / WIDTH).alias("nth")).agg(
            F.array_sort(F.collect_list(F.struct("nth", "hash"))).alias("children"), F.sum("leaves").alias("leaves"), F.ceil(F.first("total") / WIDTH).alias("total"))
        run = F.array_join(F.transform("children", lambda c: c.hash), "")
        level = stored(runs.select("source", "nth", "total", run.alias("run"), digest(run).alias("hash"), "leaves",
                                   _node(above, at, F.col("source"), F.col("nth")).alias("node")), "level")
        out.append(level)
    return out


def _linked(level: DataFrame, above: bool, at: int, sources: DataFrame) -> DataFrame:
    """Adds each node's ``parent``, its ``place`` among the parent's children and, for the root
    of a source, ``subroot``. Such a root has its parent above the sources."""
    inner = level.where("total > 1").withColumns({
        "parent": _node(above, at + 1, F.col("source"), F.floor(F.col("nth") / WIDTH)), "place": F.col("nth") % WIDTH, "subroot": F.lit(None).cast("string")})
    if above:
        return inner.unionByName(level.where("total = 1"), allowMissingColumns=True)
    return inner.unionByName(level.where("total = 1").withColumn("subroot", F.col("hash")).join(sources, F.col("source").eqNullSafe(F.col("of"))).drop("of"))


def _folded(run: str, place: str, leaf: str) -> str:
    """SQL for a parent's digest after one child's has become ``leaf``."""
    return f"sha2(concat(left({run}, {DIGEST} * {place}), {leaf}, substr({run}, {DIGEST} * {place} + {DIGEST + 1})), 256)"


PROOF = "id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
CLIMB = f"""
WITH RECURSIVE climb AS (
    SELECT members, parent, place, folds, proof, subroot FROM {{rows}}
    UNION ALL
    SELECT c.members, n.parent, n.place, transform(c.folds, x -> {_folded("n.run", "c.place", "x")}),
           concat(c.proof, left(n.run, {DIGEST} * c.place), substr(n.run, {DIGEST} * c.place + {DIGEST + 1})),
           coalesce(c.subroot, n.subroot)
    FROM climb c JOIN {{nodes}} n ON c.parent = n.node
)
SELECT * FROM climb LIMIT ALL
"""


def merkle_proofs(leaves: DataFrame) -> DataFrame:
    """Root, proof and recomputed root for each leaf of a data set.

    ``leaves`` holds ``id``, ``source``, ``leaf``, the recorded digest of a row, and ``now``, the
    digest that the row has today. Leaves ascend by id within a source, equal ids by
    digest, and missing ids come first; sources ascend by their UTF-8 bytes, a missing one
    first. Nodes are joined in runs of 16, the last run of a source being shorter, until one
    is left. Returns ``id, leaf``, the ``subroot`` of its source and the ``root``;
    ``proof_sha256``, the digest of all siblings on its way up, each level from left to right;
    ``folded_root``, the root that follows from ``now`` and these siblings; and ``verified``,
    whether this is the root. An empty table gives no rows. Rows that repeat an id are leaves
    of their own. Other columns are ignored.
    """
    spark = leaves.sparkSession
    placed = numbered(stored(leaves.select("id", "source", "leaf", "now"), "digests"), ["source"], ["id", "leaf"], "leaves")
    runs = placed.groupBy("source", F.floor(F.col("nth") / WIDTH).alias("nth")).agg(
        F.array_sort(F.collect_list(F.struct("nth", "id", "leaf", "now"))).alias("members"), F.first("total").alias("size"))
    runs = runs.withColumn("run", F.array_join("members.leaf", ""))
    runs = stored(runs.select(
        "source", "nth", F.ceil(F.col("size") / WIDTH).alias("total"), F.when(F.col("size") == 1, F.col("run")).otherwise(digest("run")).alias("hash"),
        F.size("members").cast("long").alias("leaves"), "members",
        F.when(F.col("size") == 1, F.col("members.now")).otherwise(F.expr(f"transform(members, (m, i) -> {_folded('run', 'i', 'm.now')})")).alias("folds")), "runs")

    within = _parents(runs, False, 1)
    tops = [level.where("total = 1").select("source", "hash", "leaves") for level in (runs, *within)]
    sources = stored(numbered(reduce(DataFrame.union, tops), [], ["source"], "sources"), "sources")
    across = _parents(sources.withColumn("source", F.lit(None).cast("string")), True, 0)
    links = sources.select(F.col("source").alias("of"), F.when(F.col("total") > 1, _node(True, 1, F.lit(None), F.floor(F.col("nth") / WIDTH))).alias("parent"),
                           F.when(F.col("total") > 1, F.col("nth") % WIDTH).alias("place"))
    last = (across or [sources])[-1].select("hash", "leaves").first()
    if last is None:
        return spark.createDataFrame([], PROOF)

    levels = [_linked(level, above, at, links) for above, first, built in ((False, 2, within), (True, 1, across)) for at, level in enumerate(built, first)]
    columns = ["node", "parent", "place", "run", "subroot", "leaves"]
    start = _linked(runs, False, 1, links).select("members", "parent", "place", "folds", F.lit("").alias("proof"), "subroot")
    if levels:
        nodes = stored(reduce(DataFrame.union, [level.select(columns) for level in levels]), "nodes")
        broad = F.col("leaves") * BROAD > last.leaves
        high = F.broadcast(nodes.where(broad))
        low = spark.sql(CLIMB, rows=start, nodes=nodes.where(~broad))
        reached = low.join(high.select(F.col("node").alias("high")), F.col("parent") == F.col("high"), "left").where("parent IS NULL OR high IS NOT NULL").drop("high")
        start = spark.sql(CLIMB, rows=stored(reached, "reached"), nodes=high).where("parent IS NULL")
    each = start.select(F.array_join("members.leaf", "").alias("run"), "proof", "subroot", "folds", F.posexplode("members").alias("i", "member"))
    siblings = F.expr(f"concat(left(run, {DIGEST} * i), substr(run, {DIGEST} * i + {DIGEST + 1}), proof)")
    return each.select("member.id", "member.leaf", "subroot", F.lit(last.hash).alias("root"), F.sha2(siblings, 256).alias("proof_sha256"),
                       F.get("folds", "i").alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Proofs of all documents against a manifest, where every fifth text or so has lost its
    upper case since the manifest was made."""
    documents = read_table(spark, folder, "documents")
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    changed = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    leaf = digest(*(sized(F.col(c)) for c in FIELDS))
    now = F.when(changed, digest(*(sized(lower if c == "text" else F.col(c)) for c in FIELDS))).otherwise(leaf)
    return merkle_proofs(documents.select(F.col("doc_id").alias("id"), "source", leaf.alias("leaf"), now.alias("now"))).withColumnRenamed("id", "doc_id")
