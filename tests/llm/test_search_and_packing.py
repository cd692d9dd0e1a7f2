"""Vector search, benchmark search, licence and address rules, and packing.
All texts, addresses and vectors are made up for the tests."""

import os
import random

import numpy as np
import pytest

from foldwise.llm.decontamination import find_benchmark_items, smallest_edit
from foldwise.llm.license_scan import NOTICES, scan_licenses
from foldwise.llm.packing import WordTokenizer, best_fit, pack, token_pieces
from foldwise.llm.url_filter import RULES, filter_urls
from foldwise.llm.vector_search import nearest_vectors


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = [(i, rng.normal(size=12).tolist()) for i in range(300)]
    vectors[20] = (20, vectors[10][1])  # a tie
    odd = [(300, None), (301, [float("nan")] * 12), (302, [None] * 12), (None, vectors[3][1])]
    table = spark.createDataFrame([(i, v, 1) for i, v in vectors + odd], "vec_id long, embedding array<float>, rank int")
    x = np.floor(256 * np.array([v for _, v in vectors], dtype=np.float32).astype(np.float64))
    want = set()
    for q in range(0, 300, 50):
        scores = x @ x[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        want |= {(q, n + 1, int(i), int(scores[i])) for n, i in enumerate(best)}
    assert {tuple(r) for r in nearest_vectors(table, "id % 50 = 0").collect()} == want
    assert {tuple(r) for r in nearest_vectors(table, "id % 50 = 0", block=4).collect()} == want
    assert nearest_vectors(table.limit(0), "id % 50 = 0").count() == 0
    assert nearest_vectors(table.where("vec_id < 3"), "id = 0").count() == 2


def test_nearest_vectors_with_equal_lengths_and_zero_queries(spark):
    rng = np.random.default_rng(6)
    x = np.concatenate([np.zeros((20, 4)), np.tile([3.0, 0, 0, 4], (60, 1)), rng.integers(-9, 9, (120, 4)), 90 * np.eye(4)[[0] * 6]])
    x = x[rng.permutation(len(x))]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    scores = x @ x.T
    np.fill_diagonal(scores, -np.inf)
    want = {(q, n + 1, int(i), int(scores[q, i])) for q in range(len(x)) for n, i in enumerate(np.lexsort((np.arange(len(x)), -scores[q]))[:5])}
    assert {tuple(r) for r in nearest_vectors(table, "true", scale=1, block=8).collect()} == want


def edit_table(item, text):
    row = [0] * (len(text) + 1)
    for i, word in enumerate(item, 1):
        last, row = row, [i]
        for j, other in enumerate(text, 1):
            row.append(min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (word != other)))
    return min(row)


def test_smallest_edit_equals_the_distance_table():
    rng = random.Random(2)
    for _ in range(300):
        item, text = ([rng.choice("abcd") for _ in range(rng.randint(1, n))] for n in (12, 25))
        assert smallest_edit(item, text)[0] == edit_table(item, text)


def test_benchmark_items_are_found_under_edits(spark):
    rng = random.Random(4)
    words = [f"w{n}" for n in range(2000)]
    prose = lambda n: [rng.choice(words) for _ in range(n)]
    items = {i: prose(rng.randint(10, 60)) for i in range(40)}
    documents, want = [(1000, None, 1), (1001, "", 1), (None, " ".join(items[0]), 1)], set()
    for i, item in items.items():
        copy = item[:]
        for _ in range(len(item) // 10):
            at = rng.randrange(len(copy))
            copy[at:at + 1] = rng.choice([[], prose(1), [copy[at], *prose(1)]])
        documents += [(i, " ".join(prose(80) + copy + prose(30)).upper(), 1), (100 + i, " ".join(prose(150)), 1)]
        want.add((i, i))
    table = spark.createDataFrame(documents, "doc_id long, text string, item int")
    benchmark = spark.createDataFrame([*((i, " ".join(t)) for i, t in items.items()), (90, "too short"), (91, None)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_benchmark_items(table, benchmark).collect()} == want
    assert find_benchmark_items(table, benchmark.limit(0)).count() == 0


def test_short_benchmark_items_are_found_word_for_word(spark):
    items = [(1, "Who wrote the first novel?"), (2, "wombat"), (3, "one two three four five six seven"), (4, " \n")]
    texts = [(1, "a b who  WROTE the\nfirst novel? Who wrote the first novel?"), (2, "who wrote the last novel? one two three"), (3, "four five six seven"),
             (4, "x one two three four five six seven"), (5, "one two three four six seven"), (6, ""), (7, "Wombat")]
    found = find_benchmark_items(spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {tuple(r) for r in found.collect()} == {(1, 1, 6, 0), (4, 3, 7, 0), (7, 2, 0, 0)}


def test_license_spans(spark):
    rows = [
        (1, "Released under the MIT License. Not the mit  LICENSE!"),
        (2, "This program is free software; you may redistribute it and/or modify it under the terms of the GNU General Public License"),
        (3, "mit licenses and a mİt license"), (4, None), (5, ""), (6, "mit"), (None, "mit license"),
    ]
    found = scan_licenses(spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, label string")).collect()
    exact = {(r.doc_id, r.label, r.first_word) for r in found if r.exact}
    assert exact == {(1, "mit", 3), (1, "mit", 7), (2, "gpl", 19)}
    assert {(r.doc_id, r.label) for r in found if not r.exact} == {(2, "gpl")}


def test_license_notices_need_their_words_once_and_in_order(spark):
    notice = dict(NOTICES)["apache"]
    words = notice.split()
    rows = [
        (1, "the license " * 8), (2, " ".join(f"{a} {b}" for a, b in reversed(list(zip(words, words[1:]))))),
        (3, " ".join(f"{a} {b} x" for a, b in zip(words, words[1:]))),
        (4, f"{notice} {notice}"), (5, "so " * 9 + notice.replace("use this", "use or sell this").replace("a copy of ", "")),
    ]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).where("NOT exact").collect()
    assert sorted((r.doc_id, r.label, r.first_word, round(r.share, 2)) for r in found) == [
        (4, "apache", 0, 1.0), (4, "apache", len(words), 1.0), (5, "apache", 8, 0.75)]


def test_page_verdicts_follow_rules_then_aliases(spark):
    link = '<link rel="canonical" href="%s">'
    rows = [
        (1, "http://a.example.net/en/1", None), (2, "HTTP://A.NET/x", ""), (3, "https://other.info/p?x=1", link % "http://b.net/y"),
        (4, "http://b.net/y", None), (5, "https://www.other.info/p.html#top", None), (6, None, None), (7, "no address", None),
        (8, "https://both.info/q", link % "http://b.net/y" + link % "http://c.org/fr/z"), (9, "http://notnet/", None), (10, "http://c.org/fr/z", None),
    ]
    pages = lambda n: spark.createDataFrame([(i, u, h, "x") for i, u, h in rows[:n]], "page_id long, url string, html string, rule string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in filter_urls(pages(7), RULES).collect()}
    assert got[1] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert got[2] == ("a.net", "/x", "net/", "block")
    assert got[3] == ("other.info", "/p", None, "block") and got[5][3] == "block"
    assert got[6] == got[7] == ("", "", None, "allow")
    got = {r.page_id: r.verdict for r in filter_urls(pages(10), RULES).collect()}
    assert got[3] == got[8] == got[9] == "allow" and got[4] == "block"


def test_links_to_pages_not_crawled_carry_their_verdict(spark):
    link, refresh = '<link rel="canonical" href="%s">', '<meta http-equiv="refresh" content="0; url=%s">'
    rows = [
        (1, "http://one.info/a", link % "http://gone.net/x"), (2, "http://two.info/a", refresh % "//gone.example.com/de/x"),
        (3, "http://three.info/a/b", link % "../c/./d.html"), (4, "http://three.info/c/d", link % "http://gone.net/y"),
        (5, "http://four.info/a/b", refresh % "c"), (6, "http://four.info/a/c", link % "http://gone.net/z"),
        (7, "http://five.info/a", link % "mailto:x@gone.net"), (8, "http://six.info", link % "e?u=http://gone.net/"), (9, "http://seven.info/a", None),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    redirects = spark.createDataFrame([("http://gone.net/w", "http://seven.info/a")], "src string, dst string")
    got = {r.page_id for r in filter_urls(pages, RULES, redirects).collect() if r.verdict == "block"}
    assert got == {1, 2, 3, 4, 5, 6, 9}


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_cached_ids_equal_the_tokenizer(tokenizer):
    from tokenizers import Tokenizer
    whole, cached = Tokenizer.from_file(tokenizer), WordTokenizer(tokenizer)
    texts = ["It's the Été of 2024, isn't it?\tTabs too", "x²+ÿ_a--b 12.5%", "İstanbul é 你好 \U0001f600 <|endoftext|>", "¡Óscar! ßÄÖ ¼ ª·º \x1c \x85", "", "a\n\nb  c"]
    for text in texts + [chr(c) + "a" + chr(c) for c in range(33, 0x250)]:
        assert np.frombuffer(cached(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


def test_best_fit_places_every_piece_once():
    rng = random.Random(1)
    counts = {n: rng.randint(1, 40) for n in rng.sample(range(1, 65), 40)}
    sequences, placed = {}, {n: [] for n in counts}
    for length, low, high, first, offset in best_fit(counts, 64):
        placed[length] += range(low, high)
        for k in range(high - low):
            assert sequences.get(first + k, 0) == offset
            sequences[first + k] = offset + length
    assert all(sorted(placed[n]) == list(range(counts[n])) for n in counts)
    gaps = []  # best fit piece by piece
    for length in sorted((n for n, c in counts.items() for _ in range(c)), reverse=True):
        fitting = [g for g in gaps if g >= length]
        if fitting:
            gaps.remove(min(fitting))
        gaps.append((min(fitting) if fitting else 64) - length)
    assert max(sequences.values()) <= 64 and len(sequences) == len(gaps)


def test_packed_tokens_are_those_of_the_texts(spark, tokenizer):
    rows = [(i, "word " * (i * 37 % 400)) for i in range(40)] + [(40, None), (41, None)]
    pieces = token_pieces(spark.createDataFrame(rows, "doc_id long, text string"), tokenizer, capacity=128)
    packed = pack(pieces, 128).collect()
    assert sum(r.length for r in packed) == sum(i * 37 % 400 for i in range(40)) + 42
    ends = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert ends.get(r.sequence_id, 0) == r.offset and len(r.ids) == 4 * r.length
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 128
    assert pack(pieces.limit(0), 128).count() == 0
