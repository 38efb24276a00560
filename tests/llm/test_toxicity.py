"""Toxicity scores on small made-up rows; the insults and invented words are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from typoclock.llm import toxicity

WORDS = [a + b + c for a in "ba ke li mo nu ra".split() for b in "nab kel rim mor tus".split() for c in "an es o um".split()]


def made_up(n, rng):
    """Texts with a label: toxic ones hold an insult, some written with other signs, or a word that begins with 'zorg'."""
    rows = []
    for k in range(n):
        words, toxic = rng.choices(WORDS, k=rng.randrange(15, 60)), k % 4 == 0
        if toxic:
            for _ in range(2):
                words.insert(rng.randrange(len(words)), rng.choice(["stupid", "STUP1D", "ѕtupіd", "zorg" + rng.choice(WORDS), "zorg" + rng.choice(WORDS), "stu\u00adpid,"]))
        elif k % 20 == 1:
            words.insert(rng.randrange(len(words)), "zorgon")  # harmless, though it begins like the others
        rows.append((k, " ".join(words), int(toxic)))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    rows = made_up(600, random.Random(1))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return toxicity.fit_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic"))


def test_held_out_texts(spark, model):
    rows = made_up(200, random.Random(2))
    got = toxicity.score_toxicity(spark.createDataFrame(rows, "doc_id long, text string, score int"), model).collect()
    wrong = [r.doc_id for r in got if (r.score >= 0.3) != (r.doc_id % 4 == 0)]
    assert len(wrong) <= 2 and all(k % 4 == 0 for k in wrong)


def test_odd_texts(spark, model):
    rows = [(0, None), (1, ""), (2, "?! 1234 @"), (3, WORDS[0] + " " + " ".join(WORDS) * 2000), (4, "you $tup1d"), (4, "you $tup1d")]
    got = toxicity.score_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()
    assert all(r.score < 0.3 and r.terms == [] for r in got[:4])
    assert got[4].score == got[5].score > 0.3 and len(got[4].terms) == 1
    assert toxicity.score_toxicity(spark.createDataFrame([], "doc_id long, text string"), model).count() == 0


def test_labels_that_teach_nothing(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string")
    for labels, score in (([], 0.0), ([(1, 0), (2, None)], 0.0), ([(1, 1), (9, 0)], 1.0)):
        fitted = toxicity.fit_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert [round(r.score, 6) for r in toxicity.score_toxicity(docs, fitted).collect()] == [score, score]


def test_folding(spark):
    row = spark.createDataFrame([("ΒАD w0rd-2017 ｆｕｌｌ a$$ x", )], "text string").select(toxicity.folded_words(F.col("text"))).first()
    assert row[0] == ["bad", "word", "2017", "fuii", "ass", "x"]
