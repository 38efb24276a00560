"""Jobs without reference SQL: error bounds of the estimates, stored round trips, laws."""

from collections import Counter, defaultdict

import pytest

from tests import brute
from typoclock.plans import analysis, runs, text


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def _bag(df):
    return Counter(tuple(str(v) for v in r) for r in df.collect())


def test_per_day_tests_against_brute_force(spark, small):
    pairs = analysis.paired_differences(spark, small).collect()
    by = defaultdict(list)
    for r in pairs:
        by[(str(r.source_day), r.bucket_1, r.bucket_2)].append(r.diff)
    rows = analysis.per_day_signed_rank(spark, small).collect()
    days = {str(r.source_day) for r in pairs}
    assert len(rows) == 6 * len(days)
    for r in rows:
        n_pairs, n, w, p = brute.signed_rank(by.get((str(r.source_day), r.bucket_1, r.bucket_2), []))
        assert (r.n_pairs, r.n_nonzero) == (n_pairs, n)
        if w is None:
            assert r.statistic is None and r.p_value is None
        else:
            assert r.statistic == pytest.approx(w) and r.p_value == pytest.approx(p, abs=1e-9)


def test_stored_study_equals_lazy_plan(spark, small):
    lazy = [tuple(r) for r in analysis.spelling_study_test(spark, small).collect()]
    stored = [tuple(r) for r in runs.spelling_study(spark, small).collect()]
    assert len(lazy) == 6
    for a, b in zip(lazy, stored):
        assert a[:4] == b[:4]
        assert a[4] == pytest.approx(b[4]) if a[4] is not None else b[4] is None


def test_audit_kept_words_equal_dictionary(spark, small):
    kept = Counter((r.lang, r.word) for r in text.dictionary_entry_audit(spark, small).where("status = 'kept'").collect())
    built = Counter((r.lang, r.word) for r in text.dictionary_build(spark, small).collect())
    assert kept == built


def test_rerunning_a_day_replaces_only_that_day(spark, small):
    from typoclock.plans.study import read_word_entries, table_path
    from typoclock.plans.text import store_dictionary
    from typoclock.sources.storage import new_run_dir, read_days
    from typoclock.sources.tweets import read_tweets

    records = read_tweets(spark, table_path(small, "tweets"))
    out = new_run_dir(spark, "test-rerun")
    dictionary = store_dictionary(read_word_entries(spark, small), f"{out}/dictionary")
    days = runs.days_present(records)
    runs.run_day(records, dictionary, days[0], out)
    runs.run_day(records, dictionary, days[1], out)
    before_other = _bag(read_days(spark, f"{out}/scores", [days[1]]))
    once = _bag(read_days(spark, f"{out}/scores", [days[0]]))
    runs.run_day(records, dictionary, days[0], out)
    assert _bag(read_days(spark, f"{out}/scores", [days[0]])) == once
    assert _bag(read_days(spark, f"{out}/scores", [days[1]])) == before_other
    counts = read_days(spark, f"{out}/stage_counts").collect()
    assert sorted(str(r.source_day) for r in counts) == sorted(str(d) for d in days[:2])
