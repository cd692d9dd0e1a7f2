"""Toxic language by a weighted grammar over clauses.

A text is cut into clauses, and the words of a clause become symbols for insults,
threats, targets, negation and reported speech. Finite-state rewriting steps, applied in
turn, take back negated insults, soften reported ones, and join an insult or a threat
with its target. The symbols left carry weights; their sum over all clauses is the
score. Stems of further insults are learnt from labelled texts, in any language.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.storage import stored
from foldwise.llm.text import slices
from foldwise.llm.training import held_out, labelled_texts
from foldwise.sources.tables import read_table

#: Labelled texts learnt from, at most.
MOST_TEXTS = 10_000
STEM_LENGTHS = range(4, 9)

#: Words of each class; a star stands for any ending.
WORDS = {
    "insult": "idiot* moron* stupid pathetic worthless scum loser* trash clown* disgusting imbecile* dumbass* bastard* "
              "dummkopf* abschaum connard* crétin* estúpido* imbécil*",
    "threat": "kill hurt destroy murder strangle stab shoot",
    "target": "you your u he she they them him her we his their du dich ihr tu vous te usted",
    "negation": "not never no isn't aren't wasn't don't nicht kein keine keinen pas jamais nunca",
    "speech": "said says say told called calls wrote claims claimed quoted allegedly sagte dit dijo",
    "filler": "a an the such so really very just even that is are was were will to gonna be am ein eine un une una all",
}
SYMBOLS = {"insult": "I", "threat": "T", "target": "Y", "negation": "N", "speech": "S", "filler": "f"}

#: Rewriting steps, in order: pattern over the clause's symbols, and what replaces it.
STEPS = [
    (re.compile("N(f*)[IT]"), r"N\1o"),                                   # "not an idiot"
    (re.compile("S([^IT]*)[IT]"), r"S\1r"),                               # "she said he was an idiot"
    (re.compile("Tf*Y"), "H"),                                            # "kill you"
    (re.compile("Yf*I|If*Y"), "D"),                                       # "you are an idiot"
    (re.compile("T"), "o"),                                               # a threat word without a target
]
WEIGHTS = {"I": 1.0, "D": 1.5, "H": 1.5, "r": 0.3}

CLAUSE = re.compile(r"[.!?;:\n]")
WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")


def compiled(classes: dict[str, str]) -> dict[str, re.Pattern]:
    """A pattern over whole words for each class."""
    return {name: re.compile(r"\b(?:" + "|".join(re.escape(w[:-1]) + r"\w*" if w[-1] == "*" else re.escape(w) for w in sorted(set(words.split()))) + r")\b")
            for name, words in classes.items()}


def clause_weight(clause: str, classes: dict[str, re.Pattern]) -> float:
    """Weight of one lower-cased clause after all rewriting steps."""
    symbols = "".join(next((SYMBOLS[name] for name, pattern in classes.items() if pattern.fullmatch(word)), "o") for word in WORD.findall(clause))
    for pattern, output in STEPS:
        before = None
        while before != symbols:
            before, symbols = symbols, pattern.sub(output, symbols)
    return sum(WEIGHTS.get(symbol, 0.0) for symbol in symbols)


def text_weight(text: str | None, classes: dict[str, re.Pattern], wanted: re.Pattern) -> float:
    """Sum over the clauses that hold an insult or a threat; the others weigh nothing."""
    text, total, done = (text or "").lower(), 0.0, 0
    for match in wanted.finditer(text):
        if match.start() >= done:
            start = max(text.rfind(mark, done, match.start()) for mark in ".!?;:\n") + 1
            end = CLAUSE.search(text, match.end())
            done = end.start() if end else len(text)
            total += clause_weight(text[start:done], classes)
    return total


def _stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        rows: tuple[list, list, list] = ([], [], [])
        for key, text, label in zip(*(batch.column(c).to_pylist() for c in ("id", "text", "label"))):
            words = set(WORD.findall(text.lower()))
            stems = {w[:n] for w in words for n in STEM_LENGTHS if len(w) >= n}
            rows[0].extend([key] * len(stems))
            rows[1].extend([label] * len(stems))
            rows[2].extend(stems)
        yield pa.RecordBatch.from_arrays([pa.array(rows[0], pa.int64()), pa.array(rows[1], pa.int32()), pa.array(rows[2], pa.string())], ["id", "label", "stem"])


def learn_insults(documents: DataFrame, labels: DataFrame, cover: int = 4) -> list[str]:
    """Word stems that mark toxic texts, from up to ``MOST_TEXTS`` labelled ones.

    Candidates stand in hardly any clean text, and in so many toxic ones that chance would
    give them as few clean ones once in ten thousand times at most. They are taken
    by how many toxic texts they explain that have fewer than ``cover`` stems so far, so
    words that merely belong to one copied text are passed over.
    """
    texts = stored(labelled_texts(documents, labels, "toxic", MOST_TEXTS), "labelled")
    sizes = {r["label"]: r["count"] for r in texts.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return []
    least = max(toxic // 200, math.ceil(math.log(1e-4) / math.log(toxic / (toxic + clean))))
    is_toxic = F.col("label") == 1
    found = (texts.mapInArrow(_stems, "id long, label int, stem string").groupBy("stem")
             .agg(F.count_if(is_toxic).alias("toxic"), F.count_if(~is_toxic).alias("clean"), F.collect_list(F.when(is_toxic, F.col("id"))).alias("ids"))
             .where((F.col("toxic") >= least) & (F.col("clean") * toxic * 500 <= F.col("toxic") * clean))
             .orderBy(F.desc("toxic"), F.desc(F.length("stem")), "stem"))
    covered, chosen = Counter(), []
    for row in found.toLocalIterator():  # one partition at a time, however many candidates there are
        if toxic - sum(n >= cover for n in covered.values()) < least:
            break  # too few texts are left for another stem
        fresh = [i for i in row["ids"] if covered[i] < cover]
        if any(row["stem"].startswith(s) or s.startswith(row["stem"]) for s in chosen) or len(fresh) < max(least, row["toxic"] / 4):
            continue
        chosen.append(row["stem"])
        covered.update(row["ids"])
    return chosen


def score_toxicity(documents: DataFrame, stems: list[str], carry: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id, score`` and the columns named in ``carry`` for every row. The score is 0
    without toxic clauses and goes towards 1 with more of them.

    ``stems`` are insults besides the built-in ones. One plain insult is enough for 0.5.
    Null and empty texts score 0. Rows that repeat a doc_id, or have none, are scored one
    by one. Other columns are ignored.
    """
    words = {**WORDS, "insult": " ".join([WORDS["insult"], *(s + "*" for s in stems)])}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = compiled(words)
        wanted = compiled({"any": words["insult"] + " " + words["threat"]})["any"]
        for batch in slices(batches):
            scores = [1 - math.exp(-text_weight(text, classes, wanted)) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(scores, pa.float64())], [*kept, "score"])

    kept = ["doc_id", *carry]
    schema = "".join(f"`{c}` {documents.schema[c].dataType.simpleString()}, " for c in kept) + "score double"
    return documents.select(*dict.fromkeys([*kept, "text"])).mapInArrow(run, schema)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by the grammar with stems learnt from the labelled ones."""
    documents = read_table(spark, folder, "documents")
    scored = score_toxicity(documents, learn_insults(documents, read_table(spark, folder, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
