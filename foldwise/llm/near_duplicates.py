"""Near-duplicate documents: min-hash banding with keys made of pairs of half bands.

A document is its set of word shingles. ``HALVES`` short groups of min-hashes are
computed once, and every pair of them is one table key, so 48 min-hashes serve 120
tables of six. Documents that meet in a table are candidates; a link counts only
after the full shingle sets are compared.

No group of colliding documents is expanded into all its pairs. Texts with equal
sets are collapsed first. Each text is then compared with the smallest text it
collides with, which joins large families. Only texts that still have a likely partner
in another component are then compared with each other, in blocks, so no link between
components is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.components import connected_components
from foldwise.llm.storage import stored
from foldwise.llm.text import WordHasher, mix, ngrams, slices, text_buffer
from foldwise.sources.tables import read_table

HALVES, ROWS = 16, 3
SKETCH_BITS = 4
#: Texts compared at once, all with all, where components remain to be joined.
BLOCK = 128
#: Slots that ids are dealt to where a few of many texts are looked up.
SLOTS = 1 << 24
_SEEDS = mix(np.arange(1, 2 * HALVES * ROWS + 1, dtype=np.uint64)).reshape(2, -1)


def shingle_sets(texts: pa.Array, width: int, hasher: WordHasher) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text. A text of fewer than ``width``
    words is one shingle; a text without words has none."""
    data, bounds = text_buffer(texts)
    words, _, first = hasher(data, bounds)
    grams, out = ngrams(words, width), []
    for at, to in zip(first[:-1].tolist(), first[1:].tolist()):
        if to - at >= width:
            out.append(np.unique(grams[at:to - width + 1]))
        else:
            out.append(ngrams(words[at:to], to - at) if to > at else grams[:0])
    return out


def _signatures(width: int):
    """Arrow function giving each text its set size, set fingerprint, half bands and sketch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in slices(batches):
            sets = shingle_sets(batch.column("text"), width, hasher)
            sizes = np.array([len(s) for s in sets])
            full = sizes > 0
            n = len(sets)
            minima = np.zeros((HALVES * ROWS, n), np.uint64)
            prints = np.zeros((2, n), np.uint64)
            if full.any():
                values = np.concatenate(sets)
                at = (np.cumsum(sizes) - sizes)[full]
                for k in range(HALVES * ROWS):
                    minima[k, full] = np.minimum.reduceat((values ^ _SEEDS[0, k]) * (_SEEDS[1, k] | np.uint64(1)), at)
                prints[0, full] = np.add.reduceat(values, at)
                prints[1, full] = np.add.reduceat(mix(values), at)
            halves = minima[0::ROWS].copy()
            for k in range(1, ROWS):
                halves = mix(halves) + minima[k::ROWS]
            halves = mix(halves)
            places = np.arange(HALVES * ROWS, dtype=np.uint64)[:, None]
            bits = [np.bitwise_or.reduce(((mix(minima) >> np.uint64(b)) & np.uint64(1)) << places, axis=0) for b in range(SKETCH_BITS)]
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, n * HALVES + 1, HALVES), pa.int32()), pa.array(halves.T.ravel().view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), *(pa.array(p.view(np.int64)) for p in prints), lists,
                 *(pa.array(b.view(np.int64)) for b in bits)],
                ["id", "size", "print_a", "print_b", "halves", *(f"bits{b}" for b in range(SKETCH_BITS))])
    return run


SIGNATURE = "id long, size long, print_a long, print_b long, halves array<long>, " + ", ".join(f"bits{b} long" for b in range(SKETCH_BITS))


def most_differences(percent: int) -> int:
    """Sketch places that may differ between sets of this similarity, 4.5 standard deviations included."""
    n, p = HALVES * ROWS, (1 - percent / 100) * (1 - 0.5 ** SKETCH_BITS)
    return math.ceil(n * p + 4.5 * math.sqrt(n * p * (1 - p)))


def _alike(a: str, b: str, percent: int) -> str:
    """SQL condition that two texts may be as similar as asked, by set size and sketch."""
    differ = " | ".join(f"({a}.bits{k} ^ {b}.bits{k})" for k in range(SKETCH_BITS))
    return (f"100 * least({a}.size, {b}.size) >= {percent} * greatest({a}.size, {b}.size)"
            f" AND bit_count({differ}) <= {most_differences(percent)}")


def likely_rows(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows whose ``id`` is wanted, and a few others: those that share a slot with a wanted one.

    The slots taken are a small table of fixed size at most, so it costs no shuffle to leave
    out most rows before a join that moves whole texts."""
    slot = F.pmod(F.xxhash64("id"), F.lit(SLOTS))
    place, bit = F.floor(slot / 64).alias("_place"), (slot % 64).cast("int")
    taken = wanted.groupBy(place).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("_taken"))
    return rows.withColumn("_place", place).join(F.broadcast(taken), "_place").where(F.getbit("_taken", bit) == 1).select(*rows.columns)


def _shingles(documents: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """Full shingle sets ``id, grams`` of the wanted ids."""
    def to_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in slices(batches):
            sets = [s.tobytes() for s in shingle_sets(batch.column("text"), width, hasher)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sets, pa.binary())], ["id", "grams"])

    return likely_rows(documents, wanted).join(wanted, "id").mapInArrow(to_sets, "id long, grams binary")


def _confirmed(documents: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs (a, b) whose full shingle sets are as similar as asked."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("grams_a"), batch.column("grams_b")):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = len(x) + len(y) - len(np.union1d(x, y))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    pairs = stored(pairs, "pairs")
    wanted = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    sets = stored(_shingles(documents, wanted, width), "shingles")
    return (pairs.join(sets.toDF("a", "grams_a"), "a").join(sets.toDF("b", "grams_b"), "b")
            .mapInArrow(compare, "a long, b long"))


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles have at least ``percent``
    per cent of their union in common.

    Returns one row per id: ``id, size`` (distinct shingles), ``component`` (smallest id
    reachable over links) and ``kept`` (true for that smallest id). Words are parted by
    ASCII white space and compared with A-Z lower-cased. A null, empty or blank text
    has no shingles and stands alone; a shorter text is one shingle. Rows without an id
    are left out. Rows that repeat an id count once, by the text with the smallest
    fingerprint. Other columns are ignored.
    """
    documents = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id IS NOT NULL")
    signed = documents.mapInArrow(_signatures(width), SIGNATURE)
    signed = stored(signed.groupBy("id").agg(F.min(F.struct(*[c for c in signed.columns if c != "id"])).alias("s")).select("id", "s.*"), "signatures")

    texts = stored(signed.where("size > 0").groupBy("print_a", "print_b")
                   .agg(F.min(F.struct("id", "size", "halves", *[f"bits{b}" for b in range(SKETCH_BITS)])).alias("s"))
                   .select("print_a", "print_b", "s.*"), "texts")
    sketches = texts.drop("print_a", "print_b", "halves")

    halves = texts.select("id", F.posexplode("halves").alias("place", "half"))
    shared = halves.groupBy("place", "half").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    met = (halves.join(shared, ["place", "half"]).groupBy("id")
           .agg(F.collect_list(F.struct("place", "half")).alias("halves")).where("size(halves) > 1"))
    members = (met.select("id", "halves", F.explode("halves").alias("x")).select("id", "x", F.explode("halves").alias("y"))
               .where("x.place < y.place").select(F.xxhash64("x.place", "x.half", "y.place", "y.half").alias("key"), "id"))
    groups = members.groupBy("key").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most").drop("most")
    members = stored(members.join(groups, "key"), "tables")

    star = (members.where("id > least").select(F.col("least").alias("a"), F.col("id").alias("b")).distinct()
            .join(sketches.alias("p"), F.col("a") == F.col("p.id")).join(sketches.alias("q"), F.col("b") == F.col("q.id"))
            .where(_alike("p", "q", percent)).select("a", "b"))
    links = stored(_confirmed(documents, star, width, percent), "links")
    links = links.union(_missed_links(documents, members, connected_components(links, "a", "b"), sketches, width, percent))

    component = connected_components(links, "a", "b").withColumnRenamed("node", "least")
    least = texts.select("print_a", "print_b", F.col("id").alias("least")).join(component, "least", "left")
    return (signed.select("id", "size", "print_a", "print_b").join(least, ["print_a", "print_b"], "left")
            .select("id", "size", F.coalesce("component", "least", "id").alias("component"))
            .withColumn("kept", F.col("id") == F.col("component")))


def _missed_links(documents: DataFrame, members: DataFrame, component: DataFrame, sketches: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between texts that collide but are still in different components.

    Semi-joins pick the texts that have such a partner, without listing the pairs. These
    texts are split into families that share tables, and families into blocks. Pairs of
    blocks are compared on full sets; each returns one link for two components.
    """
    placed = (members.join(component.withColumnRenamed("node", "id"), "id", "left")
              .withColumn("component", F.coalesce("component", "id")))
    sizes = placed.groupBy("key", "component").agg(F.count("*").alias("n"))
    mixed = sizes.groupBy("key").agg(F.max(F.struct("n", "component")).alias("top"), F.count("*").alias("parts")).where("parts > 1")
    placed = stored(placed.join(mixed.select("key", F.col("top.component").alias("top")), "key").join(sketches, "id"), "mixed")

    few, every = placed.where("component != top"), placed
    meet = (F.col("p.key") == F.col("q.key")) & (F.col("p.component") != F.col("q.component")) & F.expr(_alike("p", "q", percent))
    open_texts = stored(few.alias("p").join(every.alias("q"), meet, "left_semi").select("id", "component")
                        .union(every.alias("p").join(few.alias("q"), meet, "left_semi").select("id", "component")).distinct(), "open")
    tables = placed.join(open_texts.select("id"), "id").select("least", "id").distinct()
    family = connected_components(tables, "least", "id").toDF("id", "family")
    open_texts = stored(open_texts.join(family, "id", "left").withColumn("family", F.coalesce("family", "id")), "families")
    blocks = open_texts.groupBy("family").agg((F.floor(F.count("*") / BLOCK) + 1).alias("blocks"))
    blocks = stored(open_texts.join(blocks, "family").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
                    .join(_shingles(documents, open_texts.select("id"), width), "id")
                    .groupBy("family", "block").agg(F.collect_list(F.struct("id", "component", "grams")).alias("texts")), "blocks")
    pairs = blocks.alias("p").join(blocks.alias("q"), (F.col("p.family") == F.col("q.family")) & (F.col("p.block") <= F.col("q.block")))
    return pairs.select(F.col("p.texts").alias("left"), F.col("q.texts").alias("right")).mapInArrow(_compare_blocks(percent), "a long, b long")


def common_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of every left with every right set."""
    a, b = np.concatenate(left), np.concatenate(right)
    shared = np.intersect1d(a, b)
    out = np.zeros((len(left), len(right)), np.float32)
    rows = [np.repeat(np.arange(len(side)), [len(x) for x in side]) for side in (left, right)]
    for at in range(0, len(shared), 8192):
        part = shared[at:at + 8192]
        marks = []
        for values, row, n in ((a, rows[0], len(left)), (b, rows[1], len(right))):
            place = np.minimum(np.searchsorted(part, values), len(part) - 1)
            found = part[place] == values
            marks.append(np.zeros((n, len(part)), np.float32))
            marks[-1][row[found], place[found]] = 1
        out += marks[0] @ marks[1].T
    return out.astype(np.int64)


def _compare_blocks(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(batch.num_rows):
                ids, parts, sets = [], [], []
                for side in ("left", "right"):
                    texts = batch.column(side)[n].values
                    ids.append(texts.field("id").to_numpy())
                    parts.append(texts.field("component").to_numpy())
                    sets.append([np.frombuffer(g.as_buffer(), np.uint64) for g in texts.field("grams")])
                both = common_counts(*sets)
                union = np.array([len(x) for x in sets[0]])[:, None] + np.array([len(x) for x in sets[1]]) - both
                a, b = np.nonzero((100 * both >= percent * union) & (parts[0][:, None] != parts[1]))
                _, one = np.unique(np.stack([parts[0][a], parts[1][b]]), axis=1, return_index=True)
                yield pa.RecordBatch.from_arrays([pa.array(ids[0][a[one]]), pa.array(ids[1][b[one]])], ["a", "b"])
    return run


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents, by four-word shingles."""
    found = near_duplicates(read_table(spark, folder, "documents"), width=4)
    return found.select(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), F.col("component").alias("component_id"), "kept")
