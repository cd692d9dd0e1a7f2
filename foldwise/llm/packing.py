"""Token sequences of fixed length, packed from whole documents by best fit.

Documents are cut only where they exceed a sequence. Pieces go in from the longest
down, each into the smallest gap that holds it. This runs in rounds over all pieces of
one length: they are matched with the gaps of the next fitting size, ranks decide which
piece gets which gap, the gaps shrink, and the next round starts. Pieces of one length
are alike, so a round works on counts and ranges of ranks; its size depends on the
sequence length alone. Spark counts the lengths, ranks the pieces and places them.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwise.llm.storage import stored
from foldwise.llm.text import slices
from foldwise.sources.tables import read_table

PIECE = "piece int, start long, length long, ids binary"
CACHED_WORDS = 400_000


class WordTokenizer:
    """Token ids of texts by a tokenizer whose merges stay within words, with a cache per word.

    Such a tokenizer drops white space, so the ids of a text are those of its words in
    turn. Words of Latin letters, digits and punctuation are split here and only merged
    by the model; all others go through the whole tokenizer.
    """

    PARTS = re.compile(r"[^\W\d_]+|\d|(?:[^\w\s]|_)+")
    PLAIN = re.compile("[!-&(-;=-~À-įı-ɏ¡-©«-±´-¸»¿]+")

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        # Byte-level vocabularies write unprintable bytes as characters from U+0100 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [b for b in range(256) if b not in printable]
        self.letters = {b: 256 + n for n, b in enumerate(rest)}
        self.words: dict[str, bytes] = {"": b""}
        self.parts: dict[str, bytes] = {}

    def _part(self, part: str) -> bytes:
        if (ids := self.parts.get(part)) is None:
            seen = part if part.isascii() else part.encode().decode("latin-1").translate(self.letters)
            ids = self.parts[part] = b"".join(t.id.to_bytes(4, "little") for t in self.model.tokenize(seen))
        return ids

    def _word(self, word: str) -> bytes:
        if self.PLAIN.fullmatch(word):
            ids = b"".join(map(self._part, self.PARTS.findall(word.lower())))
        else:
            ids = b"".join(i.to_bytes(4, "little") for i in self.tokenizer.encode(word, add_special_tokens=False).ids)
        self.words[word] = ids
        return ids

    def __call__(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit numbers."""
        if len(self.words) > CACHED_WORDS or len(self.parts) > CACHED_WORDS:
            self.words, self.parts = {"": b""}, {}
        words = text.replace("\n", " ").split(" ")
        ids = list(map(self.words.get, words))
        if None in ids:
            ids = [self._word(w) if i is None else i for w, i in zip(words, ids)]
        return b"".join(ids)


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int = 2048, end: int = 0) -> DataFrame:
    """Token ids of each document and the id ``end``, cut into pieces of ``capacity``.

    Returns ``doc_id, piece, start, length, ids``, the ids as little-endian unsigned 32-bit
    numbers. A null or empty text is the end id alone. ``tokenizer`` is the path of the
    tokenizer's file on every machine.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = WordTokenizer(tokenizer)
        for batch in slices(batches):
            rows: list[list] = [[], [], [], [], []]
            for n, text in enumerate(batch.column("text").to_pylist()):
                ids = encode(text or "") + end.to_bytes(4, "little")
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    for column, value in zip(rows, (n, piece, at // 4, len(part) // 4, part)):
                        column.append(value)
            types = (pa.int32(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(rows[0], pa.int64())), *(pa.array(c, t) for c, t in zip(rows[1:], types))],
                                             ["doc_id", "piece", "start", "length", "ids"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, {PIECE}")


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Place pieces, given their number by length, into sequences by best fit, longest first.

    Returns ``length, low, high, sequence, offset``: pieces with ranks from low up to high
    within their length go to as many sequences from ``sequence`` on, at ``offset``.
    """
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # size: ranges (first sequence, number)
    placed, sequences = [], 0
    for length in sorted(counts, reverse=True):
        left, rank, gap = counts[length], 0, length
        while left:
            while gap <= capacity and not gaps[gap]:
                gap += 1
            if gap > capacity:
                fresh = -(-left // (capacity // length))
                gaps[capacity].append((sequences, fresh))
                sequences, gap = sequences + fresh, capacity
            first, number = gaps[gap].pop()
            taken = min(left, number)
            if taken < number:
                gaps[gap].append((first + taken, number - taken))
            placed.append((length, rank, rank + taken, first, capacity - gap))
            gaps[gap - length].append((first, taken))
            left, rank = left - taken, rank + taken
            if gap - length >= length:
                gap = length
    return placed


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign pieces to sequences of at most ``capacity`` tokens.

    ``pieces`` has ``doc_id, piece, length``, lengths from 1 to ``capacity``, and any other
    columns. Returns them all with ``sequence_id`` and ``offset``; each sequence is filled
    from 0 without gaps. Ties and repeated rows are separate pieces in any order. An empty
    table gives an empty one.
    """
    pieces = stored(pieces, "pieces")
    buckets = pieces.count() // 100_000 + 16
    pieces = pieces.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
    sizes = pieces.groupBy("length", "_bucket").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "_bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))

    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}  # at most capacity rows
    runs = pieces.sparkSession.createDataFrame(best_fit(counts, capacity), "length long, _low long, _high long, _first long, offset long")
    rank = F.col("_before") + F.col("_nth") - 1
    nth = F.row_number().over(Window.partitionBy("length", "_bucket").orderBy("doc_id", "piece"))
    return (pieces.withColumn("_nth", nth).join(sizes, ["length", "_bucket"]).withColumn("_rank", rank)
            .join(F.broadcast(runs), "length").where("_rank >= _low AND _rank < _high")
            .withColumn("sequence_id", F.expr("_first + _rank - _low")).drop("_bucket", "_nth", "_before", "_rank", "_low", "_high", "_first"))


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document piece in training sequences of 2048 tokens, with a checksum of its ids."""
    pieces = token_pieces(read_table(spark, folder, "documents"), tokenizer_path())
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
