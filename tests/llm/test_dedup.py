"""Deduplication by lines, passages and whole texts, against brute-force versions.
All texts are made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from foldwise.llm.components import connected_components
from foldwise.llm.joins import join_counted
from foldwise.llm.line_dedup import drop_repeated_lines, key_numbers, perfect_hash
from foldwise.llm.near_duplicates import likely_rows, near_duplicates
from foldwise.llm.substring_dedup import WINDOW, drop_repeated_passages

SCHEMA = "doc_id long, text string, id long, place string"


def documents(spark, rows):
    """Rows with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, 7, "x") for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    words = [f"w{n}" for n in range(300)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage, line = prose(50), "A line that many texts share"
    out = [(0, None), (1, ""), (2, "  \n\t"), (3, "one two"), (4, "One  two")]
    for i in range(5, 45):
        text = prose(rng.randint(20, 200))
        if i % 3 == 0:
            text += " " + passage + " " + prose(5)
        if i % 4 == 0:
            text += f"\n {line.upper() if i % 8 else line}\t\n" + prose(4)
        out.append((i, text))
    base = prose(150).split()
    for i in range(45, 75):  # near copies with one to twelve words changed
        copy = base[:]
        for _ in range(rng.randint(1, 12)):
            copy[rng.randrange(150)] = rng.choice(words)
        out.append((i, " ".join(copy)))
    return out + [(75, out[10][1]), (76, out[10][1]), (77, " ".join(["ha"] * 90))]


def test_perfect_hash_numbers_keys_without_gaps():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 63, 5000).astype(np.uint64))
    assert sorted(key_numbers(perfect_hash(keys), keys).tolist()) == list(range(len(keys)))
    assert key_numbers(perfect_hash(keys[:0]), keys[:3]).tolist() == [-1] * 3


def test_lines_stay_in_the_first_document_only(spark, rows):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").lower()
    owner = {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            owner.setdefault(key(line), i)
    want = {}
    for i, text in rows:
        lines = (text or "").split("\n")
        left = [x for x in lines if len(key(x)) < 10 or owner[key(x)] == i]
        want[i] = ("\n".join(left), len(lines), len(lines) - len(left))
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in drop_repeated_lines(documents(spark, rows)).collect()}
    assert got == want
    assert sum(n for _, _, n in want.values()) > 5


def test_rows_without_id_keep_their_lines(spark):
    got = drop_repeated_lines(documents(spark, [(None, "a shared long line"), (4, "a shared long line"), (2, "a shared long line")])).collect()
    assert {(r.doc_id, r.text) for r in got} == {(None, "a shared long line"), (2, "a shared long line"), (4, "")}


def test_repeated_passages_lose_every_word_covered(spark, rows):
    places = {}
    for i, text in rows:
        words = (text or "").split()
        for k in range(len(words) - WINDOW + 1):
            places.setdefault(tuple(words[k:k + WINDOW]), []).append((i, k))
    gone = {(i, k + j) for found in places.values() if len(found) > 1 for i, k in found for j in range(WINDOW)}
    want = {i: " ".join(w for k, w in enumerate((text or "").split()) if (i, k) not in gone) for i, text in rows}
    got = {r.doc_id: r.text for r in drop_repeated_passages(documents(spark, rows)).collect()}
    assert got == want
    assert want[77] == "" and want[75] == "" and gone


def test_near_duplicate_groups_equal_those_of_all_pairs(spark, rows):
    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set()

    sets = {i: shingles(t) for i, t in rows}
    component = {i: i for i in sets}
    before = None
    while before != component:
        before = dict(component)
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                    component[a] = component[b] = min(component[a], component[b])
    got = {r.id: (r.size, r.component, r.kept) for r in near_duplicates(documents(spark, rows), width=4).collect()}
    assert got == {i: (len(sets[i]), component[i], component[i] == i) for i in sets}


def test_components_of_a_long_path_a_star_and_a_loop(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 200), (None, 5)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100)}


def test_empty_tables_give_empty_results(spark):
    nothing = documents(spark, [])
    assert drop_repeated_lines(nothing).count() == drop_repeated_passages(nothing).count() == near_duplicates(nothing).count() == 0


def test_join_with_a_key_that_holds_most_rows(spark):
    rows = spark.range(30_000).selectExpr("id", "IF(id % 3 > 0, 7, id) AS k")
    counted = rows.groupBy("k").count().withColumnRenamed("count", "n").where("k % 2 = 1")
    found = join_counted(rows, counted, ["k"], ["id"], 30_000)
    want = rows.join(counted, "k")
    assert found.count() == want.count() and found.exceptAll(want.select(found.columns)).count() == 0


def test_few_texts_are_moved_to_look_some_up(spark):
    rows = spark.range(20_000).select("id", F.lit("made up").alias("text"))
    found = likely_rows(rows, spark.range(0, 20_000, 100))
    ids = {r.id for r in found.collect()}
    assert found.columns == ["id", "text"] and set(range(0, 20_000, 100)) <= ids and len(ids) < 250
