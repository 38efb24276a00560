import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import brute
from typoclock.operators import buckets, signed_rank

FIXTURE = [
    ([-1, -2, -3, -4, 5], 5, 5.0, 0.3125),
    ([6, 8, 14, 16, 23, 24, 28, 29, 41, -48, 49, 56, 60, -67, 75], 15, 96.0, 0.982330),
    ([k if k % 3 == 0 else -k for k in range(1, 51)], 50, 408.0, 0.013083),
    ([k if k % 3 == 0 else -k for k in range(1, 61)], 60, 630.0, 0.017950),
    ([0, -1, -1, 1, 2, -3, -3], 6, 6.0, 0.169362),
    ([0, 0], 0, None, None),
]


def _pairs(spark, groups_of_diffs, scale=1e-3):
    rows = []
    for g, diffs in enumerate(groups_of_diffs):
        a, b = buckets.BUCKET_PAIRS[g]
        for i, d in enumerate(diffs):
            rows.append((a, b, i, float(d) * scale))
    return spark.createDataFrame(rows, "bucket_1 string, bucket_2 string, user_id long, diff double").withColumn(
        "source_day", F.lit("2017-01-01").cast("date")
    )


def _test(spark, groups_of_diffs, scale=1e-3):
    pairs = _pairs(spark, groups_of_diffs, scale)
    return {
        (r.bucket_1, r.bucket_2): r
        for r in signed_rank.signed_rank_test(pairs, buckets.pair_frame(spark)).collect()
    }


def test_fixture_values(spark):
    got = _test(spark, [f[0] for f in FIXTURE])
    for g, (diffs, n, stat, p) in enumerate(FIXTURE):
        r = got[buckets.BUCKET_PAIRS[g]]
        assert r.n_pairs == len(diffs) and r.n_nonzero == n
        if stat is None:
            assert r.statistic is None and r.p_value is None
        else:
            assert r.statistic == stat
            assert r.p_value == pytest.approx(p, abs=1e-6)


def test_six_rows_without_data(spark):
    got = _test(spark, [[1, 2]])
    assert len(got) == 6
    empty = got[("evening", "night")]
    assert empty.n_pairs == 0 and empty.statistic is None and empty.p_value is None


@settings(max_examples=20, deadline=None)
@given(st.lists(st.integers(min_value=-6, max_value=6), min_size=1, max_size=70))
def test_against_brute_force(spark, diffs):
    r = _test(spark, [diffs])[buckets.BUCKET_PAIRS[0]]
    n_pairs, n, w, p = brute.signed_rank([d * 1e-3 for d in diffs])
    assert (r.n_pairs, r.n_nonzero) == (n_pairs, n)
    if w is None:
        assert r.statistic is None
    else:
        assert r.statistic == pytest.approx(w)
        assert r.p_value == pytest.approx(p, abs=1e-9)


def test_ranks_sum_and_ties(spark):
    diffs = [3, -1, 1, 2, -2, 5, 5, -5, 0]
    pairs = _pairs(spark, [diffs])
    rows = signed_rank.signed_ranks(pairs, skew={"min_hot_rows": 2, "rows_per_split": 1}).collect()
    n = sum(1 for d in diffs if d)
    assert len(rows) == n
    assert sum(r.rank for r in rows) == n * (n + 1) / 2
    by_mag = {}
    for r in rows:
        by_mag.setdefault(abs(r.d), set()).add(r.rank)
    assert by_mag[1_000_000] == {1.5} and by_mag[5_000_000] == {7.0}


def test_binned_ranks_match_single_bin(spark):
    diffs = [k * (-1) ** k for k in range(1, 200)]
    pairs = signed_rank.with_d(_pairs(spark, [diffs], scale=1e-4))
    mags = signed_rank.magnitude_counts(pairs, ["bucket_1", "bucket_2"])
    fine = {r.mag: r.rank for r in signed_rank.rank_magnitudes(mags, ["bucket_1", "bucket_2"], bin_bits=3).collect()}
    one = {r.mag: r.rank for r in signed_rank.rank_magnitudes(mags, ["bucket_1", "bucket_2"], bin_bits=40).collect()}
    assert fine == one


def test_null_distribution_laws(spark):
    diffs = [6, 8, 14, 16, 23, 24, 28, 29, 41, -48, 49, 56, 60, -67, 75]
    pairs = _pairs(spark, [diffs, [1, 1, 2]])
    rows = signed_rank.null_distribution(pairs).orderBy("w").collect()
    n = 15
    assert {(r.bucket_1, r.bucket_2) for r in rows} == {buckets.BUCKET_PAIRS[0]}
    assert len(rows) == n * (n + 1) // 2 + 1
    counts = [r.n_subsets for r in rows]
    assert sum(counts) == 2**n and counts == counts[::-1]
    assert rows[-1].cum_share == 1.0
    small = brute.exact_subsets(n)
    assert all(small[r.w] == r.n_subsets for r in rows)
    assert rows[96].cum_share == pytest.approx(0.982330, abs=1e-6)


def test_no_overflow_for_large_n(spark):
    n = 2_000_000
    df = spark.range(1).select(F.lit(n).alias("n"))
    nd = F.col("n").cast("double")
    v = df.select((nd * (nd + 1) * (2 * nd + 1) / 24.0).alias("v")).first().v
    assert math.isfinite(v) and v > 0
