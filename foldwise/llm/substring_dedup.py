"""Passages that occur more than once, found by seeds and removed.

Every window of ``WINDOW`` words has one seed, its smallest hash of ``SEED`` words, so
equal windows have equal seeds. Neighbouring windows mostly share a seed place; from
there the match is extended both ways to the whole stretch of words that these windows
cover. Where the stretches around a seed are equal, all their windows repeat. Only
where they differ, at the ends of a match, single windows are compared, once for each
different stretch. So rows grow with the text, not with pairs of copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.joins import join_counted
from foldwise.llm.storage import stored
from foldwise.llm.text import WordHasher, mix, ngrams, powers, slices, text_buffer
from foldwise.sources.tables import read_table

WINDOW, SEED = 35, 16
_PLACE_BITS = np.uint64(28)


def _spans(words: np.ndarray):
    """Function hashing words[a:b] for arrays a and b."""
    up, down = powers(len(words) + 1)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * up[:-1], dtype=np.uint64)])
    return lambda a, b: mix((total[b] - total[a]) * down[a] + (b - a).astype(np.uint64))


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:len(values) - step], values[step:])
        have += step
    return values


def seed_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches of windows with one seed: ``id, start, windows, seed, stretch``."""
    hasher = WordHasher(fold_case=False)
    for batch in slices(batches):
        words, _, first = hasher(*text_buffer(batch.column("text")))
        if len(words) < WINDOW:
            continue
        seeds = ngrams(words, SEED)
        ranked = (seeds >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(seeds), dtype=np.uint64)
        best = (_smallest(ranked, WINDOW - SEED + 1) & np.uint64((1 << int(_PLACE_BITS)) - 1)).astype(np.int64)
        start = np.arange(len(best))
        document = np.searchsorted(first, start, side="right") - 1
        whole = start + WINDOW <= first[document + 1]
        start, best, document = start[whole], best[whole], document[whole]
        if not len(start):
            continue
        opens = np.flatnonzero(np.r_[True, (np.diff(best) != 0) | (np.diff(document) != 0)])
        count = np.diff(np.r_[opens, len(start)])
        a, ids = start[opens], batch.column("id").to_numpy()
        stretch = _spans(words)(a, a + count - 1 + WINDOW)
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[document[opens]]), pa.array((a - first[document[opens]]).astype(np.int32)), pa.array(count.astype(np.int32)),
             pa.array(seeds[best[opens]].view(np.int64)), pa.array(stretch.view(np.int64))], ["id", "start", "windows", "seed", "stretch"])


def window_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash of each window of the stretches asked for in ``wanted``."""
    hasher = WordHasher(fold_case=False)
    for batch in slices(batches):
        words, _, first = hasher(*text_buffer(batch.column("text")))
        span = _spans(words)
        wanted = batch.column("wanted")
        document = np.repeat(np.arange(len(wanted)), np.diff(wanted.offsets.to_numpy()))
        start, count, seed, stretch = (x.to_numpy() for x in wanted.flatten().flatten())
        each = np.repeat(np.arange(len(count)), count)
        offset = np.arange(len(each)) - np.repeat(np.cumsum(count) - count, count)
        a = first[document[each]] + start[each] + offset
        yield pa.RecordBatch.from_arrays([pa.array(seed[each]), pa.array(stretch[each]), pa.array(offset.astype(np.int32)), pa.array(span(a, a + WINDOW).view(np.int64))],
                                         ["seed", "stretch", "offset", "hash"])


def _without_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        texts, counts, removed = [], [], []
        for text, ranges in zip(batch.column("text").to_pylist(), batch.column("ranges")):
            words = (text or "").encode().split()
            counts.append(len(words))
            if ranges.is_valid:
                start, length = (x.to_numpy() for x in ranges.values.flatten())
                edge = np.bincount(start, minlength=len(words) + 1) - np.bincount(start + length, minlength=len(words) + 1)
                words = [w for w, n in zip(words, np.cumsum(edge).tolist()) if not n]
            removed.append(counts[-1] - len(words))
            texts.append(b" ".join(words).decode())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
                                         ["doc_id", "text", "n_words", "n_removed"])


def drop_repeated_passages(documents: DataFrame) -> DataFrame:
    """Remove every word of a passage of at least 35 words that also stands elsewhere,
    in another document or in the same one. All its places are removed.

    Returns ``doc_id, text, n_words, n_removed``: the words left, joined by single spaces,
    and the words before and removed. Words are parted by ASCII white space and compared
    as they are. A null or empty text has no words. Rows without a doc_id keep their
    words and count for nothing. Rows may not repeat a doc_id with different texts; equal
    repeated rows are copies of each other. Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), "text").where("id IS NOT NULL AND text IS NOT NULL")
    places = stored(texts.mapInArrow(seed_places, "id long, start int, windows int, seed long, stretch long"), "seeds")
    total = places.count()
    seeds = (places.groupBy("seed").agg(F.count("*").alias("n"), F.min("stretch").alias("a"), F.max("stretch").alias("b"))
             .where("n > 1").select("seed", "n", F.expr("a = b").alias("alike")))
    places = stored(join_counted(places, stored(seeds, "seed-counts"), ["seed"], ["id", "start"], total).drop("n"), "repeated-seeds")

    differing = places.where("NOT alike")
    stretches = differing.groupBy("seed", "stretch").agg(F.count("*").alias("n"), F.min("id").alias("id"))
    asked = (differing.join(stretches.drop("n"), ["seed", "stretch", "id"]).groupBy("seed", "stretch", "id")
             .agg(F.min("start").alias("start"), F.first("windows").alias("windows"))
             .groupBy("id").agg(F.collect_list(F.struct("start", "windows", "seed", "stretch")).alias("wanted")))
    windows = stored(texts.dropDuplicates(["id"]).join(asked, "id").mapInArrow(window_hashes, "seed long, stretch long, offset int, hash long"), "windows")
    twice = windows.groupBy("seed", "hash").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    partly = windows.join(twice, ["seed", "hash"]).groupBy("seed", "stretch").agg(F.collect_set("offset").alias("offsets"))

    known = stored(stretches.select("seed", "stretch", "n").join(partly, ["seed", "stretch"], "left"), "stretches")
    found = join_counted(differing, known, ["seed", "stretch"], ["id", "start"], total)
    all_of_it = F.struct("start", (F.col("windows") - 1 + WINDOW).alias("length"))
    ranges = (places.where("alike").select("id", all_of_it.alias("range"))
              .union(found.where("n > 1").select("id", all_of_it))
              .union(found.where("n = 1").select("id", "start", F.explode("offsets").alias("offset")).select("id", F.struct((F.col("start") + F.col("offset")), F.lit(WINDOW)))))
    ranges = ranges.groupBy("id").agg(F.collect_list("range").alias("ranges"))
    return (documents.select("doc_id", "text").join(ranges, F.col("doc_id") == F.col("id"), "left").select("doc_id", "text", "ranges")
            .mapInArrow(_without_passages, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, text string, n_words long, n_removed long"))


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words counted and removed per document, with a digest of the text left."""
    left = drop_repeated_passages(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
