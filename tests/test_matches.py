"""The lasting table of matched tokens and updates of the word lists, on made-up posts and small tables."""

import collections
import datetime as dt
import os
import random
import tempfile

import pytest

from typoclock.plans import runs
from typoclock.plans.matches import MatchStore
from typoclock.plans.study import Study, StudyParams, languages, read_word_entries, table_path
from typoclock.sources.storage import read_days
from typoclock.sources.tweets import read_tweets

DAY = lambda d: dt.date(2017, 1, d)
WORDS = [("en", "hello"), ("en", "world"), ("nl", "hallo")]


def _words(spark, rows):
    return spark.createDataFrame(rows, "lang string, word string")


def _tokens(spark, rows):
    return spark.createDataFrame(rows, "lang string, token string, first_day date")


def _content(store):
    return {(r.lang, r.token): (r.first_day, r.correct_words, r.edit_distance) for r in store.read().collect()}


def test_tokens_are_matched_once(spark):
    path = os.path.join(tempfile.mkdtemp(), "matches")
    store = MatchStore(_words(spark, WORDS), path, ["en", "nl", "es"])
    assert _content(store) == {}
    first = [("en", "wrold", DAY(2)), ("en", "zzzzz", DAY(2)), ("es", "hola", DAY(2))]
    assert store.add(_tokens(spark, first)).count() == 3
    # Seen again on a later and on an earlier day; only the last one is new.
    again = [("en", "wrold", DAY(3)), ("en", "zzzzz", DAY(1)), ("nl", "halo", DAY(3))]
    assert [r.token for r in store.add(_tokens(spark, again)).collect()] == ["halo"]
    want = {
        ("en", "wrold"): (DAY(2), ["world"], 2),
        ("en", "zzzzz"): (DAY(1), None, None),
        ("es", "hola"): (DAY(2), None, None),
        ("nl", "halo"): (DAY(3), ["hallo"], 1),
    }
    assert _content(store) == want
    # A longer list for one language: its tokens are matched again, those of others are not.
    longer = MatchStore(_words(spark, [*WORDS, ("en", "zzzz")]), path, ["en", "nl", "es"])
    assert {r.lang for r in longer.add(_tokens(spark, first + again)).collect()} == {"en"}
    assert _content(longer) == {**want, ("en", "zzzzz"): (DAY(1), ["zzzz"], 1)}
    assert _content(store) == want


def _bag(df):
    return collections.Counter(tuple(str(r[c]) for c in sorted(df.columns)) for r in df.collect())


@pytest.fixture(scope="module")
def month(spark, data_root):
    data = f"{data_root}/sf0.001"
    entries = read_word_entries(spark, data)
    return read_tweets(spark, table_path(data, "month_posts")), entries, entries.unionByName(read_word_entries(spark, data, "more_word_entries"))


def test_added_languages_equal_a_clean_run(spark, month):
    records, first, both = month
    out = tempfile.mkdtemp()
    before = _bag(runs.update_word_lists(records, first, out))
    matched = read_days(spark, f"{out}/matches", schema="token string, lang string, list string").where("lang in ('en', 'nl')")
    tokens = {tuple(r) for r in matched.collect()}
    got = _bag(runs.update_word_lists(records, both, out))
    clean = Study(records, both, StudyParams(langs=languages(both)))
    assert got == _bag(clean.scores.select(*runs.SCORE_COLUMNS)) and got != before
    assert _bag(read_days(spark, f"{out}/spellings")) == _bag(clean.daily_spellings)
    # What was matched before is still there once, with the same lists.
    now = collections.Counter(tuple(r) for r in matched.collect())
    assert tokens <= set(now) and max(now.values()) == 1
    files = sorted(os.listdir(f"{out}/scores/source_day=2017-01-03"))
    assert _bag(runs.update_word_lists(records, both, out)) == got
    assert sorted(os.listdir(f"{out}/scores/source_day=2017-01-03")) == files


def test_days_in_any_order_give_the_same_table(spark, month):
    records, first, _ = month
    params = StudyParams()
    found = []
    for seed in (None, 1):
        out = tempfile.mkdtemp()
        dictionary = runs.prepared_dictionary(spark, first, out, params.mode)
        days = runs.days_present(records)[:9]
        if seed:
            random.Random(seed).shuffle(days)
            for k in range(0, 9, 3):
                runs.run_days(records, dictionary, days[k : k + 3], out)
            runs.run_day(records, dictionary, days[0], out)
        else:
            runs.run_days(records, dictionary, days, out)
        found.append((_content(runs.match_store(dictionary, out, params)), _bag(read_days(spark, f"{out}/scores"))))
    assert found[0] == found[1] and found[0][0]
