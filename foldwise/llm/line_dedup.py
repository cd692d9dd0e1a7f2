"""Repeated lines, removed from all documents but the first that holds them.

The distinct hashes of repeated lines are split into shards. Each shard is a minimal
perfect hash that numbers its lines without gaps, over plain arrays with a fingerprint,
the number of documents and the first document of each line. Documents send batches of
line hashes to the shards and look them up there, so no table of lines is joined.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.storage import stored
from foldwise.llm.text import SPACES, mix, slices
from foldwise.sources.tables import read_table

SHARD_LINES = 20_000
#: Copies of each shard, so that lookups of a very frequent line are spread over tasks.
COPIES = 4


Levels = list[tuple[int, np.ndarray]]


def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys + np.uint64(level * 0x9E3779B97F4A7C15 % (1 << 64))) % np.uint64(size)).astype(np.int64)


def perfect_hash(keys: np.ndarray) -> Levels:
    """A function that numbers these n distinct 64-bit keys from 0 to n-1.

    Each level is a bit array with twice as many slots as keys left. Keys alone in their
    slot are done, the others go on to the next level. A key's number is the count of
    bits set before its own.
    """
    levels: Levels = []
    while len(keys):
        size = 2 * len(keys)
        slot = _slots(keys, len(levels), size)
        alone = np.bincount(slot, minlength=size) == 1
        levels.append((size, np.packbits(alone)))
        keys = keys[~alone[slot]]
    return levels


def key_numbers(levels: Levels, keys: np.ndarray) -> np.ndarray:
    """Numbers of keys. Unknown keys get any number or -1, so callers compare a stored fingerprint."""
    out, left, done = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
    for level, (size, bits) in enumerate(levels):
        ones = np.unpackbits(bits)[:size]
        number = np.cumsum(ones, dtype=np.int64)
        slot = _slots(keys[left], level, size)
        found = ones[slot] == 1
        out[left[found]] = done + number[slot[found]] - 1
        left, done = left[~found], done + int(number[-1])
    return out


def line_key(line: bytes) -> bytes:
    return line.strip(SPACES).lower()


def line_hashes(text: str | None, shortest: int) -> np.ndarray:
    """128-bit hash of each line's key as two numbers; zeros for keys under ``shortest`` characters."""
    out = bytearray()
    for line in (text or "").encode().split(b"\n"):
        key = line_key(line)
        long = len(key) >= shortest and (len(key) >= 4 * shortest or len(key.decode()) >= shortest)
        out += xxhash.xxh3_128_digest(key) if long else bytes(16)
    return np.frombuffer(bytes(out), np.uint64).reshape(-1, 2)


def _hash_lines(shortest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [np.unique(h[h.any(axis=1)], axis=0) for h in (line_hashes(t, shortest) for t in batch.column("text").to_pylist())]
            lines = np.concatenate(found).view(np.int64) if found else np.empty((0, 2), np.int64)
            ids = np.repeat(batch.column("id").to_numpy(), [len(x) for x in found])
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(lines[:, 0]), pa.array(lines[:, 1])], ["id", "place", "print"])
    return run


def _build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per shard and copy, holding its hash function and arrays."""
    def packed(shard: int, parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(parts)
        place, prints, count, first = (table.column(c).to_numpy() for c in ("place", "print", "documents", "first"))
        place, one = np.unique(place.view(np.uint64), return_index=True)
        levels = perfect_hash(place)
        order = np.argsort(key_numbers(levels, place))
        arrays = [x[one][order] for x in (prints, count, first)]
        blob = pickle.dumps((levels, *arrays), protocol=5)
        return pa.RecordBatch.from_arrays([pa.array([shard] * COPIES, pa.int64()), pa.array(range(COPIES), pa.int64()), pa.array([blob] * COPIES, pa.binary())], ["shard", "copy", "index"])

    shard, parts = None, []
    for batch in batches:
        shards = batch.column("shard").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(shards)) + 1).tolist(), len(shards)]
        for at, to in zip(cuts, cuts[1:]):
            if to > at:
                if parts and shards[at] != shard:
                    yield packed(shard, parts)
                    parts = []
                shard = int(shards[at])
                parts.append(batch.slice(at, to - at))
    if parts:
        yield packed(shard, parts)


def _look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines that their document loses. Each shard's index comes before its lookups."""
    at, index = None, None
    for batch in batches:
        where = batch.column("shard").to_numpy() * COPIES + batch.column("copy").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(where)) + 1).tolist(), len(where)]
        for a, b in zip(cuts, cuts[1:]):
            if a == b:
                continue
            part = batch.slice(a, b - a)
            if where[a] != at:
                at, index = where[a], None
            if part.column("index")[0].is_valid:
                index = pickle.loads(part.column("index")[0].as_py())
                part = part.slice(1)
            if index is None or not part.num_rows:
                continue
            levels, prints, _, first = index
            ids, place, mark = (part.column(c).to_numpy() for c in ("id", "place", "print"))
            slot = key_numbers(levels, place.view(np.uint64))
            drop = (slot >= 0) & (prints[slot] == mark) & (first[slot] != ids)
            yield pa.RecordBatch.from_arrays([pa.array(ids[drop]), pa.array(place[drop])], ["id", "place"])


def _without_lines(shortest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, lines, dropped = [], [], []
            for text, drops in zip(batch.column("text").to_pylist(), batch.column("drops").to_pylist()):
                parts = (text or "").split("\n")
                lines.append(len(parts))
                if drops:
                    gone = np.isin(line_hashes(text, shortest)[:, 0].view(np.int64), np.array(drops))
                    parts = [p for p, g in zip(parts, gone.tolist()) if not g]
                    text = "\n".join(parts)
                texts.append(text or "")
                dropped.append(lines[-1] - len(parts))
            rest = [c for c in batch.schema.names if c not in ("text", "drops")]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), pa.array(texts, pa.string()), pa.array(lines, pa.int64()), pa.array(dropped, pa.int64())],
                                             [*rest, "text", "n_lines", "n_dropped"])
    return run


def drop_repeated_lines(documents: DataFrame, carry: tuple[str, ...] = (), shortest: int = 10) -> DataFrame:
    """Remove lines that an earlier document holds too.

    Lines are compared without white space at their ends and with A-Z lower-cased. Those of
    at least ``shortest`` characters stay only in the smallest doc_id that holds them; within
    that document, repeats stay. Returns ``doc_id``, the columns named in ``carry``, the
    ``text`` left, ``n_lines`` before and ``n_dropped``. Null and empty texts are one empty
    line. Rows without a doc_id are returned unchanged and count for nothing. Rows that
    repeat a doc_id count as one document. Other columns are ignored.
    """
    source = documents.select("doc_id", *carry, "text")
    known = source.select(F.col("doc_id").cast("long").alias("id"), "text").where("id IS NOT NULL AND text IS NOT NULL")
    lines = stored(known.mapInArrow(_hash_lines(shortest), "id long, place long, print long"), "lines")
    repeated = stored(lines.groupBy("place", "print").agg(F.count_distinct("id").alias("documents"), F.min("id").alias("first")).where("documents > 1"), "repeated")
    shards = repeated.count() // SHARD_LINES + 1
    shard = F.pmod(F.col("place"), F.lit(shards)).alias("shard")

    index = (repeated.select(shard, "*").repartition("shard").sortWithinPartitions("shard")
             .mapInArrow(_build_shards, "shard long, copy long, index binary"))
    wanted = lines.select(shard, F.pmod("id", F.lit(COPIES)).alias("copy"), F.lit(None).cast("binary").alias("index"), "id", "place", "print")
    both = index.select("*", *[F.lit(None).cast("long").alias(c) for c in ("id", "place", "print")]).union(wanted)
    gone = (both.repartition("shard", "copy").sortWithinPartitions("shard", "copy", F.col("id").isNotNull())
            .mapInArrow(_look_up, "id long, place long").groupBy("id").agg(F.collect_list("place").alias("drops")))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.drop("text").schema) + ", text string, n_lines long, n_dropped long"
    return source.join(gone, F.col("doc_id") == F.col("id"), "left").drop("id").mapInArrow(_without_lines(shortest), schema)


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines counted and dropped per document, with a digest of the text left."""
    left = drop_repeated_lines(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
