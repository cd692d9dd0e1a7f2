"""Quality and toxicity scores on texts made up for the tests."""

import random

import pytest

from foldwise.llm.quality import score_quality, train_quality
from foldwise.llm.toxicity import WORDS, compiled, learn_insults, score_toxicity, text_weight
from foldwise.llm.training import held_out, labelled_texts


@pytest.fixture(scope="module")
def tables(spark):
    """Junk has marks after its words; toxic texts hold invented insults with many endings."""
    rng = random.Random(9)
    texts, labels = [], []
    for i in range(400):
        junk, toxic = i % 4 == 0, i % 5 == 0
        words = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(rng.randint(20, 60))]
        if toxic:
            for _ in range(3):
                words[rng.randrange(len(words))] = "zorgu" + rng.choice(["s", "lin", "ta", "rre"])
        texts.append((i, " ".join(w + "###" if junk else w for w in words), "x"))
        labels.append((i, int(not junk), int(toxic)))
    labels += [(None, 1, 1), (3000, None, None)]
    return (spark.createDataFrame(texts + [(400, None, "x"), (401, "", "x"), (None, "text", "x")], "doc_id long, text string, score string"),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


def test_quality_holds_on_texts_not_learnt_from(tables):
    documents, labels = tables
    scored = score_quality(documents, train_quality(documents, labels))
    assert scored.count() == documents.count() and scored.where("score IS NULL OR score < 0 OR score > 1").count() == 0
    unseen = scored.where(held_out(scored.doc_id)).join(labels, "doc_id").collect()
    assert len(unseen) > 40 and all((r.score >= 0.5) == (r.quality == 1) for r in unseen)


def test_insult_stems_are_learnt_and_hold_on_other_texts(tables):
    documents, labels = tables
    stems = learn_insults(documents, labels)
    assert stems == ["zorgu"]
    scored = score_toxicity(documents, stems)
    unseen = scored.where(held_out(scored.doc_id)).join(labels, "doc_id").collect()
    assert all((r.score >= 0.5) == (r.toxic == 1) for r in unseen)


def test_thousands_of_words_of_copied_texts_hide_no_insult(spark):
    """Made-up table: 40 toxic copies of one long text, whose words are all candidates, and 30
    other toxic texts that share nothing but an invented insult."""
    rng = random.Random(2)

    def word():
        return "".join(rng.choice("abcdefghijklmnop") for _ in range(9))

    long = " ".join(word() for _ in range(4000))
    texts = [(f"{long} {word()}", 1) for _ in range(40)] + [(f"{word()} zorgulin {word()}", 1) for _ in range(30)]
    texts += [(" ".join(word() for _ in range(20)), 0) for _ in range(200)]
    documents = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, (_, y) in enumerate(texts)], "doc_id long, toxic int")
    assert any("zorgulin".startswith(stem) for stem in learn_insults(documents, labels))


def test_equal_texts_take_the_label_of_the_smallest_id(spark):
    documents = spark.createDataFrame([(i, "same") for i in range(1, 30)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(1, 30)], "doc_id long, toxic int")
    found = labelled_texts(documents.repartition(5), labels.repartition(3), "toxic", 1000).collect()
    first = min(r.doc_id for r in documents.where(~held_out(documents.doc_id)).collect())
    assert [(r.id, r.text, r.label) for r in found] == [(first, "same", first % 2)]


def test_without_labels_the_models_are_neutral(tables):
    documents, labels = tables
    assert learn_insults(documents, labels.limit(0)) == []
    assert {r.score for r in score_quality(documents, train_quality(documents, labels.limit(0))).collect()} == {0.5}


@pytest.mark.parametrize("text, toxic", [
    ("You are an idiot.", True), ("What a pathetic clown", True), ("I will kill you!", True),
    ("She is not an idiot.", False), ("He said she was stupid.", False), ("They kill time in the garden.", False),
    ("He said nothing. You moron!", True), ("", False), (None, False),
])
def test_grammar(text, toxic):
    classes = compiled(WORDS)
    wanted = compiled({"any": WORDS["insult"] + " " + WORDS["threat"]})["any"]
    assert (text_weight(text, classes, wanted) >= 0.7) == toxic
