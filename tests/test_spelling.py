from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import brute
from typoclock.operators import spelling

EN = ["hello", "world", "word", "ward", "form", "from", "the", "cat", "spelling", "house"]
NL = ["café", "fiets"]

NEAREST = {
    ("en", "hello"): (["hello"], 0),
    ("en", "helo"): (["hello"], 1),
    ("en", "wurd"): (["ward", "word"], 1),
    ("en", "fomr"): (["form", "from"], 2),
    ("en", "cats"): (["cat"], 1),
    ("en", "hxxxo"): (["hello"], 3),
    ("nl", "fiets"): (["fiets"], 0),
    ("nl", "cafe"): (["café"], 1),
}
NO_ROW = [("en", "hxxxx"), ("en", "jello"), ("en", "spelng"), ("en", "fiets")]


def _dictionary(spark):
    rows = [("en", w) for w in EN] + [("nl", w) for w in NL]
    return spark.createDataFrame(rows, "lang string, word string")


def _vocab(spark, pairs):
    return spark.createDataFrame(pairs, "lang string, token string")


def _as_dict(df):
    return {(r.lang, r.tweet_word): (list(r.correct_words), r.edit_distance) for r in df.collect()}


def test_nearest_fixture(spark):
    vocab = _vocab(spark, list(NEAREST) + NO_ROW)
    for broadcast in (True, False):
        got = _as_dict(spelling.nearest_spellings(vocab, _dictionary(spark), broadcast_dictionary=broadcast))
        assert got == NEAREST


def test_candidates_include_exact_and_respect_blocking(spark):
    vocab = _vocab(spark, [("en", "hello"), ("en", "spelng"), ("en", "jello")])
    rows = spelling.fuzzy_candidates(vocab, _dictionary(spark), broadcast_dictionary=True).collect()
    got = {(r.token, r.word, r.edit_distance) for r in rows}
    assert ("hello", "hello", 0) in got
    assert not any(t in ("spelng", "jello") for t, _, _ in got)


def test_dictionary_preparation(spark):
    entries = spark.createDataFrame(
        [("en", 1, "Word"), ("en", 2, "word"), ("en", 3, "re-do"), ("en", 4, "ice cream"), ("en", 5, "---"),
         ("en", 6, "RT"), ("en", 7, "#tag"), ("en", 8, "cat ")],
        "lang string, line_no int, entry string",
    )
    words = sorted(r.word for r in spelling.prepare_dictionary(entries).collect())
    assert words == ["cat ", "ice cream", "redo", "tag", "word"]
    audit = {r.line_no: (r.word, r.status) for r in spelling.dictionary_audit(entries).collect()}
    assert audit[1] == ("word", "kept") and audit[2] == ("word", "duplicate")
    assert audit[5] == (None, "empty") and audit[6] == (None, "empty")


def _score(spark, texts, skew=None):
    posts = spark.createDataFrame(
        [(i, t) for i, t in texts],
        "id bigint, text string",
    ).select(
        F.lit("2017-01-01").cast("date").alias("source_day"), "id", F.lit(1).cast("bigint").alias("user_id"),
        F.lit("en").alias("lang"), F.lit("morning").alias("time_bucket"), F.lit(None).cast("timestamp_ntz").alias("ts"),
        F.lit(8).alias("hour"), "text",
    )
    clean = spelling.with_clean_text(posts)
    toks = spelling.tokenize(clean)
    vocab = spelling.vocabulary(toks)
    near = spelling.nearest_spellings(vocab, _dictionary(spark), broadcast_dictionary=True)
    ver = spelling.token_verdicts(toks, near, vocab, skew=skew)
    return spelling.attach_scores(clean, spelling.post_counts(ver))


def test_post_scores_fixture(spark):
    rows = _score(spark, [(1, "hello world"), (2, "hello helo helo teh jello"), (3, "the cat"),
                          (4, "hello helo"), (4, "hello helo")]).collect()
    by_id = {}
    for r in rows:
        by_id.setdefault(r.tweet_id, []).append((r.num_words, r.num_mistakes, r.mistake_ratio))
    assert by_id[1] == [(2, 0, 0.0)]
    assert by_id[2] == [(3, 2, 2 / 3)]
    assert 3 not in by_id
    assert by_id[4] == [(4, 2, 0.5), (4, 2, 0.5)]


def test_post_scores_salted_equal_plain(spark):
    # Made-up texts for the test; "hello" is frequent enough to be split.
    texts = [(i, "hello helo world " * (1 + i % 3)) for i in range(40)]
    plain = sorted(tuple(r) for r in _score(spark, texts).drop("ts").collect())
    salted = sorted(
        tuple(r) for r in _score(spark, texts, skew={"min_hot_rows": 5, "rows_per_split": 3}).drop("ts").collect()
    )
    assert plain == salted


def test_fuzzy_plan_is_broadcast_hash_join_without_python(spark):
    vocab = _vocab(spark, [("en", "helo")])
    df = spelling.nearest_spellings(vocab, _dictionary(spark), broadcast_dictionary=True)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


_letters = st.text(alphabet="abcdeé", min_size=1, max_size=7)


@settings(max_examples=15, deadline=None)
@given(st.lists(_letters, min_size=1, max_size=25), st.lists(_letters, min_size=1, max_size=12))
def test_nearest_equals_brute_force(spark, words, tokens):
    words = sorted(set(words))
    toks = sorted({t for t in tokens if len(t) >= 4})
    dictionary = spark.createDataFrame([("en", w) for w in words], "lang string, word string")
    vocab = spark.createDataFrame([("en", t) for t in toks], "lang string, token string")
    got = _as_dict(spelling.nearest_spellings(vocab, dictionary, broadcast_dictionary=True))
    want = brute.nearest({"en": toks}, {"en": set(words)})
    assert got == want
