"""Effect sizes and author effects against plain computations on small made-up samples."""

import itertools
import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from typoclock.operators import author_effects, buckets, effect_size


def plain_effect(diffs):
    """Estimate and interval with all averages formed."""
    n = len(diffs)
    averages = sorted((a + b) / 2 for a, b in itertools.combinations_with_replacement(diffs, 2))
    k = max(1, math.floor(n * (n + 1) / 4 - 1.96 * math.sqrt(n * (n + 1) * (2 * n + 1) / 24)))
    return n, float(np.median(averages)), averages[k - 1], averages[-k]


@settings(deadline=None, max_examples=200)
@given(st.lists(st.one_of(st.floats(-1, 1), st.sampled_from([0.0, 0.5, -0.5, 1.0, -1.0, 1 / 3])), min_size=1, max_size=40))
def test_effect_equals_all_averages(diffs):
    positions, counts = np.unique(np.round(np.array(diffs) / effect_size.STEP).astype(int), return_counts=True)
    got = effect_size._summary(positions, counts)
    assert got == pytest.approx(plain_effect(diffs), abs=5e-5)
    assert got[2] <= got[1] <= got[3]


def test_effects_of_very_large_samples():
    # The same sample, each value 10**10 times: its interval closes in on the median of all pairs.
    positions, counts = np.array([-20000, 0, 10, 20000]), np.array([1, 2, 3, 1]) * 10**10
    n, middle, low, high = effect_size._summary(positions, counts)
    assert n == 7 * 10**10 and low == pytest.approx(middle, abs=1e-4) and high == pytest.approx(middle, abs=1e-4)


def test_effect_sizes_for_every_pair(spark):
    rows = [("morning", "night", 0.1), ("morning", "night", -0.3), ("morning", "night", None), ("evening", "night", 0.25)]
    got = {(r.bucket_1, r.bucket_2): tuple(r)[2:] for r in effect_size.effect_sizes(
        spark.createDataFrame(rows, "bucket_1 string, bucket_2 string, diff double"), buckets.pair_frame(spark)).collect()}
    assert len(got) == 6 and got["morning", "evening"] == (0, None, None, None)
    assert got["morning", "night"] == pytest.approx(plain_effect([0.1, -0.3]), abs=1e-4)
    assert got["evening", "night"] == pytest.approx((1, 0.25, 0.25, 0.25), abs=1e-4)


DAYS, TIMES = ("mo", "tu", "we"), ("am", "pm")


def plain_effects(rows):
    """Dense least squares with a column per author and level; None if an effect is undetermined."""
    authors = sorted({r[0] for r in rows})
    used = [[x for x in names if any(r[k] == x for r in rows)] for k, names in ((1, DAYS), (2, TIMES))]
    columns = [(k, x) for k, names in ((0, authors), (1, used[0]), (2, used[1])) for x in names]
    design = np.array([[float(r[k] == x) for k, x in columns] for r in rows])
    zero = np.array([[float(c == k) for c, _ in columns] for k in (1, 2)])
    whole = np.vstack([design, zero * 1000])
    if np.linalg.matrix_rank(whole) < len(columns):
        return None
    solution = np.linalg.lstsq(whole, np.array([r[3] for r in rows] + [0, 0]), rcond=None)[0]
    return dict(zip(columns, solution))


@pytest.mark.parametrize("seed", range(6))
def test_author_effects_equal_a_dense_solution(spark, seed):
    rng = np.random.default_rng(seed)
    days = DAYS[: 3 - seed % 2]
    n = (60, 40, 12, 7, 5, 3)[seed]
    rows = [(int(rng.integers(1 + n // 4)), str(rng.choice(days)), str(rng.choice(TIMES)), float(rng.random())) for _ in range(n)]
    frame = lambda rows: spark.createDataFrame(rows, "user_id long, day string, time string, ratio double")
    solve = lambda rows: {(r.factor, r.level): (r.n_means, r.effect) for r in author_effects.author_effects(frame(rows), "ratio", {"day": DAYS, "time": TIMES}).collect()}
    got, want = solve(rows + [(1, "mo", "am", None), (1, "never", "am", 1.0)]), plain_effects(rows)
    for k, factor, names in ((1, "day", DAYS), (2, "time", TIMES)):
        for level in names:
            count, effect = got[factor, level]
            assert count == sum(r[k] == level for r in rows)
            if want is None or not count:
                assert effect is None
            else:
                assert effect == pytest.approx(want[k, level], abs=1e-9)
    shifted = solve([(a, d, t, v + 5 * (a == 0)) for a, d, t, v in rows])
    assert all(shifted[key][1] == pytest.approx(got[key][1], abs=1e-9) for key in got if got[key][1] is not None)


def test_author_effects_without_rows(spark):
    none = spark.createDataFrame([], "user_id long, day string, time string, ratio double")
    got = author_effects.author_effects(none, "ratio", {"day": DAYS, "time": TIMES}).collect()
    assert [(r.factor, r.level, r.n_means, r.effect) for r in got] == [*[("day", d, 0, None) for d in DAYS], *[("time", t, 0, None) for t in TIMES]]
