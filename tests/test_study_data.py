"""The whole study on the small data folders, against a plain-Python version of it."""

from collections import Counter, defaultdict

import pytest

from tests import brute
from typoclock.operators import buckets
from typoclock.plans.study import Study


def _python_study(tweets, entries):
    """Scores, nearest spellings and test rows computed in plain Python."""
    words = defaultdict(set)
    for r in entries:
        w = brute.clean(r.entry)
        if w:
            words[r.lang].add(w)
    posts = []
    for r in tweets:
        u = r.user
        if r.lang not in ("en", "nl") or u is None or u.utc_offset is None or u.id is None:
            continue
        b = brute.local_bucket(r.timestamp_ms, u.utc_offset)
        if b is None:
            continue
        day = r.archive_file[:7] + "-" + r.archive_file[8:10]
        posts.append((day, r.id, u.id, r.lang, b[0], brute.clean(r.text)))
    active = defaultdict(set)
    for day, _i, uid, _l, bucket, _t in posts:
        active[(day, uid)].add(bucket)
    cohort = [p for p in posts if len(active[(p[0], p[2])]) >= 2]
    toks = defaultdict(set)
    for p in cohort:
        for t in (p[5] or "").split():
            if len(t) >= 4:
                toks[p[3]].add(t)
    near = brute.nearest(toks, words)
    counts = defaultdict(lambda: [0, 0])
    for day, pid, _u, lang, _b, text in cohort:
        if pid is None:
            continue
        for t in (text or "").split():
            v = near.get((lang, t))
            if v is not None:
                counts[(day, pid)][0] += 1
                counts[(day, pid)][1] += v[1] > 0
    scores = [
        (day, pid, uid, bucket, counts[(day, pid)][1] / counts[(day, pid)][0])
        for day, pid, uid, _l, bucket, _t in cohort
        if pid is not None and counts[(day, pid)][0] > 0
    ]
    per = defaultdict(list)
    for day, _p, uid, bucket, ratio in scores:
        per[(day, uid, bucket)].append(ratio)
    means = {k: sum(v) / len(v) for k, v in per.items()}
    tests = {}
    for a, b in buckets.BUCKET_PAIRS:
        diffs = [means[(d, u, a)] - means[(d, u, b)] for (d, u, x) in means if x == a and (d, u, b) in means]
        tests[(a, b)] = brute.signed_rank(diffs)
    return scores, near, tests


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_study_matches_python_version(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    s = Study.from_dir(spark, data_dir)
    tweets = s.records.collect()
    entries = s.word_entries.collect()
    ref_scores, ref_near, ref_tests = _python_study(tweets, entries)

    got_near = {(r.lang, r.tweet_word): (list(r.correct_words), r.edit_distance) for r in s.nearest.collect()}
    assert got_near == ref_near

    got_scores = Counter(
        (str(r.source_day), r.tweet_id, r.user_id, r.time_bucket, round(r.mistake_ratio, 12)) for r in s.scores.collect()
    )
    assert got_scores == Counter((d, p, u, b, round(x, 12)) for d, p, u, b, x in ref_scores)

    for r in s.test.collect():
        n_pairs, n, w, p = ref_tests[(r.bucket_1, r.bucket_2)]
        assert (r.n_pairs, r.n_nonzero) == (n_pairs, n)
        if w is None:
            assert r.statistic is None and r.p_value is None
        else:
            assert r.statistic == pytest.approx(w)
            assert r.p_value == pytest.approx(p, abs=1e-9)
