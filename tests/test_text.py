import pytest
from pyspark.sql import functions as F

from tests import brute
from typoclock.functions.text import clean_text, split_tokens

# (text, tokens in span mode, tokens in token mode); None means "same as span".
CASES = [
    ("Hello, World!", ["hello", "world"], None),
    ("RT @bob: this is realy good", ["good"], ["this", "is", "realy", "good"]),
    ("nice day #sun", ["nice", "day", "sun"], ["nice", "day"]),
    ("see https://t.co/Ab1 now", ["see", "httpstcoab1", "now"], ["see", "now"]),
    ("ART rt RT", ["art", "rt"], None),
    ("don't re-do", ["dont", "redo"], None),
    ("don’t café…", ["don’t", "café…"], None),
    ("a #x b\nc d", ["a", "c", "d"], ["a", "b", "c", "d"]),
    ("x #a b", ["x", "b"], None),
    ("mail a@b.c today ok", ["mail", "aok"], ["mail", "abc", "today", "ok"]),
    ("fish &amp; chips", ["fish", "amp", "chips"], None),
    ("!!!", [], None),
    ("RT RT RT x", ["x"], None),
    ("x\x1c#tag y\x1fz", ["x", "z"], ["x", "y", "z"]),
]


def _tokens(spark, texts, mode):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    rows = df.select("i", split_tokens(clean_text("text", mode)).alias("t")).orderBy("i").collect()
    return [r.t for r in rows]


@pytest.mark.parametrize("mode", ["span", "token"])
def test_cleaning_table(spark, mode):
    texts = [c[0] for c in CASES if c[1] is not None]
    expected = [c[1] if mode == "span" or c[2] is None else c[2] for c in CASES if c[1] is not None]
    assert _tokens(spark, texts, mode) == expected


@pytest.mark.parametrize("mode", ["span", "token"])
def test_cleaning_matches_python_regex(spark, mode):
    # Made-up post texts for the test, with odd white space, tags and marks.
    texts = [
        "RT @a_b: Check THIS out!! #Wow https://x.example/a?b=c",
        "line one #tag\nline two @user end",
        "tab\there #x y z",
        "émoji 🔥 #FIRE… “quotes” & stuff",
        "URT RTs RT_ xRT RT",
        "#only",
        "@",
        "end with tag #x ",
        "mixed\x1dsep #a\x1eb c",
        "",
    ]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    got = [r.c for r in df.select("i", clean_text("text", mode).alias("c")).orderBy("i").collect()]
    assert got == [brute.clean(t, mode) for t in texts]
    toks = _tokens(spark, texts, mode)
    assert toks == [brute.clean(t, mode).split() for t in texts]


def test_null_text_gives_null(spark):
    df = spark.createDataFrame([(None,)], "text string")
    r = df.select(clean_text("text").alias("c"), split_tokens(clean_text("text")).alias("t")).first()
    assert r.c is None and r.t is None


def test_cleaning_is_native(spark):
    df = spark.createDataFrame([("a b",)], "text string").select(clean_text("text").alias("c"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
