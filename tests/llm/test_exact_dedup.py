import hashlib
import os
import random
import re

from foldwise.llm.exact_dedup import document_copies, drop_copies, exact_copies


def _by_hand(rows):
    groups = {}
    for key, text in rows:
        digest = hashlib.sha256(re.sub(r"[\x20\x09-\x0D]", "", text or "").encode()).hexdigest()
        groups.setdefault(digest, []).append((-len(text or ""), key is None, key or 0))
    return sorted((key, str(None if min(group)[1] else min(group)[2]), len(group), digest)
                  for digest, group in groups.items() for _, missing, number in group for key in [str(None if missing else number)])


def _found(rows):
    return sorted((str(r.id), str(r.keep_id), r.group_size, r.digest) for r in rows)


def test_equals_grouping_by_hand(spark):
    pick = random.Random(3)
    texts = ["a b", "ab", " a\tb\x0b", "a b", "", None, " \n", "A B", "\U0001f600 x", "\U0001f600x"]
    rows = [(i, pick.choice(texts)) for i in range(400)]
    rows += [(i, "one text that makes up most of the table" + " " * (i % 3)) for i in range(400, 1200)]
    rows += [(i, f"text {i // 2}") for i in range(1200, 3600)] + [(7, "ab"), (7, "ab"), (None, "ab"), (None, "only here")]
    pick.shuffle(rows)
    found = exact_copies(spark.createDataFrame(rows, "doc_id long, text string").repartition(6)).collect()
    assert _found(found) == _by_hand(rows)
    kept = [r for r in found if r.kept]
    assert len(kept) == len({r.digest for r in found}) and all(r.id == r.keep_id for r in kept)


def test_empty_table_and_columns_that_clash(spark):
    assert exact_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    rows = spark.createDataFrame([(1, "x", 5, "d", 0), (2, "x ", 6, "e", 0), (3, "y", 7, "f", 0)], "doc_id long, text string, id int, digest string, row int")
    assert sorted(drop_copies(rows).collect()) == [(2, "x ", 6, "e", 0), (3, "y", 7, "f", 0)]


def test_documents(spark, sf001):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).collect()]
    found = document_copies(spark, sf001)
    assert found.dtypes == [("doc_id", "bigint"), ("keep_id", "bigint"), ("group_size", "bigint"), ("kept", "boolean"), ("text_sha256", "string")]
    assert _found(found.toDF("id", "keep_id", "group_size", "kept", "digest").collect()) == _by_hand(rows)
    assert not any(re.search("Python|Arrow|Pandas", line) for line in found._jdf.queryExecution().executedPlan().toString().split("\n"))
