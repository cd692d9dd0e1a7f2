"""Benchmark items in training documents, found under small edits.

Edit distance is mapped to Hamming distance by a random walk: it copies a word to each
step of its output, and random bits of that word decide whether it moves on to the next
one. Two walks with the same bits over similar texts fall into step again after an edit,
so their outputs agree in most places. A few sampled places of the output form a key;
several walks with keys of their own reach the recall. What shares a key with an item is
then checked by exact edit distance over the whole item.

Windows are sized by the item: those of half its length, rounded down to a power of two,
read forwards in its first half and backwards in its second. Within the edits allowed,
an item always keeps ``RUN`` neighbouring words, so only windows that begin with such a
run are embedded. Short items are looked up by one hash of all their words instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.storage import stored
from foldwise.llm.text import WordHasher, mix, ngrams, slices, text_buffer
from foldwise.sources.tables import read_table

RUN = 3
WALKS, SAMPLED = 6, 3
FILTER_BITS = 23
#: Items of fewer words are found word for word only; edited, they cannot be told from ordinary prose.
SHORTEST = 8
WIDTHS = [4 << k for k in range(12)]


def embedded_keys(words: np.ndarray, start: np.ndarray, forward: bool, width: int) -> np.ndarray:
    """Keys of the windows of ``width`` words from each start, one column per walk."""
    keys = np.empty((len(start), WALKS), np.uint64)
    step = 1 if forward else -1
    for walk in range(WALKS):
        random = np.random.default_rng([walk, width])
        places = set(random.choice(np.arange(1, 3 * width // 2), SAMPLED, replace=False).tolist())
        at = np.zeros(len(start), np.int64)
        key = np.full(len(start), 2 * width + forward, np.uint64) + np.uint64(walk << 32)
        for k in range(max(places) + 1):
            word = np.where(at < width, words[np.clip(start + step * at, 0, len(words) - 1)], np.uint64(0))
            if k in places:
                key = mix(key ^ word)
            at += (mix(word + np.uint64(random.integers(1 << 62))) & np.uint64(1)).astype(np.int64)
        keys[:, walk] = key
    return keys


def run_marks(runs: np.ndarray, forward: bool, width: int) -> np.ndarray:
    """Numbers of word runs in the filter, apart for each direction and window width."""
    return (mix(runs + np.uint64(2 * width + forward)) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keys of all windows of each item, and the filter numbers of the runs they begin with.
    A short item has one key for the whole of it."""
    hasher = WordHasher()
    for batch in slices(batches):
        words, _, first = hasher(*text_buffer(batch.column("text")))
        for item, a, b in zip(batch.column("item").to_pylist(), first.tolist(), first[1:].tolist()):
            n, own = b - a, words[a:b]
            if n < SHORTEST:
                if n:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([item]), pa.array([0]), pa.array(ngrams(own, n).view(np.int64)), pa.array([0]), pa.array([n]), pa.array([True])],
                        ["item", "at", "key", "mark", "width", "whole"])
                continue
            width, runs = 1 << ((n // 2).bit_length() - 1), ngrams(own, RUN)
            for forward in (True, False):
                at = np.arange(len(runs))
                at = at[at + width <= n] if forward else at[at + RUN >= width]
                start = at if forward else at + RUN - 1
                keys, marks = embedded_keys(own, start, forward, width), run_marks(runs[at], forward, width)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(keys.size, item)), pa.array(np.repeat(at, WALKS)), pa.array(keys.ravel().view(np.int64)), pa.array(np.repeat(marks, WALKS)),
                     pa.array(np.full(keys.size, width)), pa.array(np.zeros(keys.size, bool))], ["item", "at", "key", "mark", "width", "whole"])


def _filter_of(rows: DataFrame, column: str) -> np.ndarray:
    """Bit array of 2**FILTER_BITS places with the given ones set; its size does not grow with the items."""
    numbers = rows.select(F.expr(f"{column} div 32768").alias("part"), F.expr(f"{column} % 32768").alias("bit")).distinct()
    out = np.zeros(1 << FILTER_BITS, bool)
    for part, bits in numbers.groupBy("part").agg(F.collect_list("bit")).toLocalIterator():
        out[part * 32768 + np.array(bits)] = True
    return np.packbits(out)


def _is_set(bits: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    return (bits[numbers >> 3] >> (7 - (numbers & 7)).astype(np.uint8)) & 1 == 1


def _key_mark(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def smallest_edit(item: list, text: list) -> tuple[int, int]:
    """Least word edits that turn the item into any part of the text, and where that part ends.
    Columns of the distance table are kept as bits of whole numbers."""
    places: dict = {}
    for k, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << k
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, score, best, end = full, 0, len(item), len(item), 0
    for k, word in enumerate(text):
        same = places.get(word, 0)
        level = (((same & up) + up) ^ up) | same | down
        rise, fall = down | (~(level | up) & full), up & level
        score += bool(rise & top) - bool(fall & top)
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = fall | (~(level | rise) & full), rise & level
        if score < best:
            best, end = score, k + 1
    return best, end


def find_benchmark_items(documents: DataFrame, items: DataFrame, percent: int = 80) -> DataFrame:
    """Benchmark items contained in documents, up to ``100 - percent`` per cent of the item's
    words edited.

    Returns one row per document and item found: ``doc_id, item_id, last_word, edits``, the
    least number of words added, dropped or changed and the number of the last word of that
    place. Words are parted by ASCII white space, with A-Z lower-cased. Items under eight
    words are found without edits only. Texts that are null or have no words and rows
    without an id are left out. Rows that repeat an id are
    searched one by one and reported once. Other columns are ignored.
    """
    items = items.select(F.col("item_id").cast("long").alias("item"), F.col("text")).dropna()
    documents = documents.select(F.col("doc_id").cast("long").alias("doc"), "text").dropna()
    windows = stored(items.mapInArrow(_item_windows, "item long, at long, key long, mark long, width long, whole boolean"), "items")
    shapes = sorted((r["width"], r["whole"]) for r in windows.select("width", "whole").distinct().collect())
    widths, lengths = ([width for width, whole in shapes if whole == short] for short in (False, True))  # widths are powers of two
    share = documents.sparkSession.sparkContext.broadcast
    runs_set = share(_filter_of(windows.where("NOT whole"), "mark"))
    keys_set = share(_filter_of(windows.select(F.shiftrightunsigned("key", 64 - FILTER_BITS).alias("key")), "key"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in slices(batches):
            words, _, first = hasher(*text_buffer(batch.column("text")))
            runs, ids = ngrams(words, RUN), batch.column("doc").to_numpy()
            for n in lengths:
                keys = ngrams(words, n)
                at = np.flatnonzero(_is_set(keys_set.value, _key_mark(keys)))
                document = np.searchsorted(first, at, side="right") - 1
                inside = at + n <= first[document + 1]
                at, document = at[inside], document[inside]
                if len(at):  # the first place of an item in a document is enough
                    _, once = np.unique(np.stack([document, keys[at].view(np.int64)]), axis=1, return_index=True)
                    at, document = at[once], document[once]
                    yield pa.RecordBatch.from_arrays([pa.array(ids[document]), pa.array(at - first[document]), pa.array(keys[at].view(np.int64))], ["doc", "place", "key"])
            for width in widths:
                for forward in (True, False):
                    at = np.flatnonzero(_is_set(runs_set.value, run_marks(runs, forward, width)))
                    if not len(at):
                        continue
                    keys = embedded_keys(words, at if forward else at + RUN - 1, forward, width)
                    row, walk = np.nonzero(_is_set(keys_set.value, _key_mark(keys)))
                    document = np.searchsorted(first, at[row], side="right") - 1
                    yield pa.RecordBatch.from_arrays([pa.array(ids[document]), pa.array(at[row] - first[document]), pa.array(keys[row, walk].view(np.int64))], ["doc", "place", "key"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for doc, text, candidates in zip(*(batch.column(c).to_pylist() for c in ("doc", "text", "candidates"))):
                words = text.encode().lower().split()
                for candidate in candidates:
                    item = candidate["text"].encode().lower().split()
                    allowed, found = len(item) * (100 - percent) // 100 if len(item) >= SHORTEST else 0, None
                    for start in sorted(set(candidate["starts"])):
                        low = max(0, start - 2 * allowed)
                        edits, end = smallest_edit(item, words[low:start + len(item) + 2 * allowed])
                        if edits <= allowed and (found is None or edits < found[0]):
                            found = edits, low + end - 1
                            if not edits:
                                break
                    if found:
                        rows.append((doc, candidate["item"], found[1], found[0]))
            columns = zip(*rows) if rows else ([], [], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "item_id", "last_word", "edits"])

    met = documents.mapInArrow(search, "doc long, place long, key long").join(windows.select("key", "item", "at"), "key")
    candidates = (met.select("doc", "item", F.expr("place - at").alias("start")).groupBy("doc", "item").agg(F.collect_set("start").alias("starts"))
                  .join(items, "item").groupBy("doc").agg(F.collect_list(F.struct("item", "text", "starts")).alias("candidates")))
    found = documents.join(stored(candidates, "candidates"), "doc").mapInArrow(verify, "doc_id long, item_id long, last_word long, edits long")
    return found.groupBy("doc_id", "item_id").agg(F.min(F.struct("edits", "last_word")).alias("best")).select("doc_id", "item_id", "best.last_word", "best.edits")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return find_benchmark_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
