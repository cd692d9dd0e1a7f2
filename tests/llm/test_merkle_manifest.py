import hashlib
import os
import zlib

import pytest

from foldwise.llm.merkle_manifest import document_proofs


def _h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def _climb(nodes):
    """Levels of a tree over ``nodes``, the last of one node."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_h(*levels[-1][i:i + 16]) for i in range(0, len(levels[-1]), 16)])
    return levels


def _siblings_and_root(levels, i, value):
    out = []
    for level in levels[:-1]:
        run, at = level[i // 16 * 16:i // 16 * 16 + 16], i % 16
        out += run[:at] + run[at + 1:]
        value, i = _h(*run[:at], value, *run[at + 1:]), i // 16
    return out, value


def _by_hand(rows):
    sources = {}
    for row in sorted(rows, key=lambda r: (r[0], _leaf(r))):
        sources.setdefault(row[1], []).append(row)
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: _climb([_leaf(r) for r in sources[s]]) for s in order}
    top = _climb([trees[s][-1][0] for s in order])
    lower = str.maketrans({c: chr(c + 32) for c in range(65, 91)})
    out = []
    for place, source in enumerate(order):
        for i, row in enumerate(sources[source]):
            changed = zlib.crc32(str(row[0]).encode()) % 5 == 0 and row[4] is not None
            now = _leaf((*row[:4], row[4].translate(lower))) if changed else _leaf(row)
            below, value = _siblings_and_root(trees[source], i, now)
            above, value = _siblings_and_root(top, place, value)
            out.append((row[0], _leaf(row), trees[source][-1][0], top[-1][0], _h(*below, *above), value, value == top[-1][0]))
    return sorted(out)


def _made_up(count, source):
    """Invented documents; ``source`` names that of the i-th."""
    return [(i * 7 % 100_003, source(i), None if i % 9 == 0 else "en", i, None if i % 11 == 0 else f"Text {i} ÉK" * (i % 3)) for i in range(count)]


@pytest.mark.parametrize("rows", [
    [], _made_up(1, lambda i: None), _made_up(1, lambda i: "one"), _made_up(17, lambda i: "one"), _made_up(40, lambda i: f"s{i}"),
    _made_up(700, lambda i: "large" if i % 3 else None if i % 5 == 0 else f"é{i % 37}"), [(1, "a", "en", 3, "Abc")] * 20 + [(1, "a", "en", 3, "Abd")],
], ids=["empty", "one without source", "one", "one source", "lone leaves", "mixed", "repeated"])
def test_equals_a_tree_built_by_hand(spark, tmp_path, rows):
    spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert sorted(map(tuple, document_proofs(spark, str(tmp_path)).collect())) == _by_hand(rows)


def test_documents(spark, sf001):
    rows = [tuple(r[c] for c in ("doc_id", "source", "lang", "n_chars", "text")) for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).collect()]
    found = document_proofs(spark, sf001)
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(tuple, found.collect())) == _by_hand(rows)
