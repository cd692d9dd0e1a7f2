"""Text quality by a logistic regression on hashed word n-grams.

The features are single words and pairs of neighbours, hashed to 2**18 weights; runs of
punctuation are words too, and a word said twice is one feature whatever the word. The regression is trained by follow-the-regularised-leader
updates, which keep most weights at zero. A score is the sparse dot product of a text's
n-gram frequencies with the weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.storage import stored
from foldwise.llm.text import WordHasher, ngrams, slices, text_buffer
from foldwise.llm.training import held_out, labelled_texts
from foldwise.sources.tables import read_table

SIZE = 1 << 18
#: Labelled texts learnt from, at most, and per task.
MOST_TEXTS, SHARD_TEXTS = 20_000, 2_500
#: All pairs of a word with itself are one feature, so that it holds for unseen words.
REPEATED = np.uint64(1)
ALPHA, BETA, L1, L2, PASSES = 0.5, 1.0, 0.02, 0.1, 4


def text_features(texts: pa.Array, hasher: WordHasher) -> tuple[np.ndarray, np.ndarray]:
    """Weight numbers of all words and word pairs, and per text the place of its first.
    Number 0 is the intercept, which every text starts with."""
    words, _, first = hasher(*text_buffer(texts))
    pairs = np.append(ngrams(words, 2), np.zeros(1 if len(words) else 0, np.uint64))
    pairs[:-1][words[1:] == words[:-1]] = REPEATED
    n = len(texts)
    out = np.zeros(2 * len(words) + n, np.int64)
    document = np.repeat(np.arange(n), np.diff(first))
    at = 2 * np.arange(len(words)) + document + 1
    out[at] = 1 + words % np.uint64(SIZE - 1)
    out[at + 1] = 1 + pairs % np.uint64(SIZE - 1)
    last = first[1:][np.diff(first) > 0] - 1
    out[at[last] + 1] = 0  # the last word has no pair
    return out, 2 * first + np.arange(n + 1)


def _frequencies(features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    number, count = np.unique(features, return_counts=True)
    value = np.sqrt(count / len(features))
    value[0] = 1.0
    return number, value


def _train(texts: pa.Table) -> pa.Table:
    """Weights learnt from one shard of texts, one row."""
    hasher, rows = WordHasher(fold_case=False, punctuation_apart=True), []
    for batch in slices(iter(texts.sort_by("id").to_batches())):
        features, first = text_features(batch.column("text"), hasher)
        rows += [(*_frequencies(features[a:b]), y) for a, b, y in zip(first, first[1:], batch.column("label").to_pylist())]
    z, n, order = np.zeros(SIZE), np.zeros(SIZE), np.random.default_rng(7)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= L1, 0.0, -(z - np.sign(z) * L1) / ((BETA + np.sqrt(n)) / ALPHA + L2))

    for _ in range(PASSES):
        for k in order.permutation(len(rows)):
            number, value, label = rows[k]
            w = weights(z[number], n[number])
            gradient = (1 / (1 + np.exp(-np.clip(w @ value, -30, 30))) - label) * value
            more = n[number] + gradient ** 2
            z[number] += gradient - (np.sqrt(more) - np.sqrt(n[number])) / ALPHA * w
            n[number] = more
    return pa.table({"texts": pa.array([len(rows)], pa.int64()), "weights": pa.array([weights(z, n).astype(np.float32).tobytes()])})


def train_quality(documents: DataFrame, labels: DataFrame) -> np.ndarray:
    """Weights fitted on up to ``MOST_TEXTS`` labelled texts. They are dealt into shards
    by id, each shard trains a model of its own, and the weights are averaged. Without labelled texts all weights are zero."""
    texts = stored(labelled_texts(documents, labels, "quality", MOST_TEXTS), "labelled")
    shards = texts.count() // SHARD_TEXTS + 1
    shard = F.pmod(F.xxhash64("id"), F.lit(shards))
    models = texts.groupBy(shard).applyInArrow(_train, "texts long, weights binary").collect()  # one per shard, at most 9
    if not models:
        return np.zeros(SIZE, np.float32)
    return np.average([np.frombuffer(m["weights"], np.float32) for m in models], axis=0, weights=[m["texts"] for m in models]).astype(np.float32)


def score_quality(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id, score`` for every row: the probability of good quality, from 0 to 1.

    Null and empty texts get the intercept's. Rows that repeat a doc_id, or have none, are
    scored one by one. Other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(weights)  # SIZE numbers

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(fold_case=False, punctuation_apart=True)
        for batch in slices(batches):
            features, first = text_features(batch.column("text"), hasher)
            total = []
            for a, b in zip(first.tolist(), first[1:].tolist()):
                number, value = _frequencies(features[a:b])
                total.append(float(shared.value[number] @ value))
            score = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score)], ["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, by a model fitted on the labelled ones."""
    documents = read_table(spark, folder, "documents")
    weights = train_quality(documents, read_table(spark, folder, "labels"))
    scored = score_quality(documents, weights)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
