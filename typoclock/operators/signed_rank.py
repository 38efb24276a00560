"""Wilcoxon signed-rank test, one-sided (first bucket lower), as a Spark job.

Differences are compared as integers ``d = round(diff * 1e9)`` (halves away
from zero), so rounding noise in the means cannot split true ties or hide true
zeros. Zero differences are dropped before ranking; equal magnitudes share the
mean of the ranks they span.

Ranking is distributed. Rows are first reduced to one row per distinct
magnitude ``(group, |d|)`` with its count ``t`` and positive count. Magnitudes
are then cut into fixed-width value bins (``|d| >> bin_bits``): every bin holds
at most ``2**bin_bits`` distinct magnitudes, whatever the data size. A prefix
sum over the (few) bin totals gives each bin's starting rank, and a window
sorts magnitudes only within a bin. No task ever ranks a whole sample, and a
magnitude shared by a third of all rows is still one row.

The statistic is ``W+ = sum(rank * t_pos)``. With ``n <= 50``, no zero and no
tie, the p-value is exact (subset-sum counts); otherwise it is the normal
approximation with tie correction and no continuity correction. ``n = 0`` gives
null statistic and p-value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from typoclock.functions.stats import EXACT_MAX_N, exact_p_value, normal_cdf, subset_sum_counts
from typoclock.operators.skew import heavy_keys, salted_join

PAIR_KEYS = ("bucket_1", "bucket_2")
SCALE = 1e9
BIN_BITS = 20
TEST_COLUMNS = ("bucket_1", "bucket_2", "n_pairs", "n_nonzero", "statistic", "p_value")


def scaled_difference(diff: str = "diff") -> F.Column:
    """``diff * 1e9`` rounded half away from zero, as BIGINT."""
    return F.round(F.col(diff) * F.lit(SCALE), 0).cast("bigint")


def with_d(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn("d", scaled_difference())


def magnitude_counts(with_d_rows: DataFrame, groups: Sequence[str]) -> DataFrame:
    """``(groups, mag, t, t_pos)`` for non-zero ``d``."""
    return (
        with_d_rows.where(F.col("d") != 0)
        .groupBy(*groups, F.abs("d").alias("mag"))
        .agg(F.count(F.lit(1)).alias("t"), F.count_if(F.col("d") > 0).alias("t_pos"))
    )


def rank_magnitudes(mags: DataFrame, groups: Sequence[str], bin_bits: int = BIN_BITS) -> DataFrame:
    """Mid-rank of each distinct magnitude within its group (see module docstring)."""
    groups = list(groups)
    binned = mags.withColumn("_bin", F.shiftright("mag", bin_bits))
    totals = binned.groupBy(*groups, "_bin").agg(F.sum("t").alias("_bin_t"))
    before = totals.withColumn(
        "_before",
        F.coalesce(
            F.sum("_bin_t").over(
                Window.partitionBy(*groups).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).drop("_bin_t")
    within = Window.partitionBy(*groups, "_bin").orderBy("mag").rowsBetween(Window.unboundedPreceding, 0)
    return (
        binned.join(before, [*groups, "_bin"])
        .withColumn("_cum", F.sum("t").over(within))
        .withColumn("rank", F.col("_before") + F.col("_cum") - (F.col("t") - 1) / 2.0)
        .drop("_bin", "_before", "_cum")
    )


def signed_ranks(pairs: DataFrame, groups: Sequence[str] = PAIR_KEYS, *, skew: dict | None = None) -> DataFrame:
    """Each non-zero paired row with ``d``, its mid-rank and its sign.

    Rows are joined back to their magnitude's rank with a salted join: a common
    magnitude (for example a difference of exactly one half) can hold a large
    share of all rows.
    """
    groups = list(groups)
    rows = with_d(pairs).where(F.col("d") != 0).withColumn("mag", F.abs("d"))
    ranked = rank_magnitudes(magnitude_counts(with_d(pairs), groups), groups)
    heavy = heavy_keys(ranked, [*groups, "mag"], "t", **(skew or {}))
    out = salted_join(
        rows,
        ranked.select(*groups, "mag", "rank"),
        [*groups, "mag"],
        heavy,
        salt_cols=("source_day", "user_id"),
    )
    return out.select(
        *[c for c in pairs.columns if c in ("bucket_1", "bucket_2", "source_day", "user_id")],
        "d",
        "rank",
        F.signum("d").cast("int").alias("sign"),
    )


def test_from_ranks(counts: DataFrame, ranked: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Finish the test from per-group counts and ranked magnitudes."""
    groups = list(groups)
    per = ranked.groupBy(*groups).agg(
        F.sum(F.col("rank") * F.col("t_pos")).alias("_w"),
        F.sum(F.pow(F.col("t").cast("double"), 3) - F.col("t").cast("double")).alias("_ties"),
        F.max("t").alias("_max_t"),
    )
    j = counts.join(per, groups, "left")
    n = F.col("n_nonzero").cast("double")
    var = n * (n + 1) * (2 * n + 1) / 24.0 - F.coalesce(F.col("_ties"), F.lit(0.0)) / 48.0
    z = (F.col("_w") - n * (n + 1) / 4.0) / F.sqrt(var)
    exact_ok = (
        (F.col("n_nonzero") <= EXACT_MAX_N)
        & (F.col("n_pairs") == F.col("n_nonzero"))
        & (F.coalesce(F.col("_max_t"), F.lit(1)) <= 1)
    )
    has_data = F.col("n_nonzero") > 0
    stat = F.when(has_data, F.coalesce(F.col("_w"), F.lit(0.0)).cast("double"))
    p = F.when(
        has_data,
        F.when(exact_ok, exact_p_value(F.col("n_nonzero").cast("int"), stat)).otherwise(normal_cdf(z)),
    )
    return j.select(*groups, "n_pairs", "n_nonzero", stat.alias("statistic"), p.alias("p_value"))


def group_counts(with_d_rows: DataFrame, groups: Sequence[str]) -> DataFrame:
    return with_d_rows.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n_pairs"), F.count_if(F.col("d") != 0).alias("n_nonzero")
    )


def signed_rank_test(pairs: DataFrame, all_groups: DataFrame, groups: Sequence[str] = PAIR_KEYS) -> DataFrame:
    """One row per row of ``all_groups`` (groups without data get zero counts and nulls)."""
    groups = list(groups)
    d = with_d(pairs)
    counts = group_counts(d, groups)
    counts = all_groups.join(counts, groups, "left").fillna(0, ["n_pairs", "n_nonzero"])
    ranked = rank_magnitudes(magnitude_counts(d, groups), groups)
    return test_from_ranks(counts, ranked, groups)


def sign_counts(pairs: DataFrame, all_groups: DataFrame, groups: Sequence[str] = PAIR_KEYS) -> DataFrame:
    groups = list(groups)
    d = with_d(pairs)
    c = d.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.count_if(F.col("d") > 0).alias("n_positive"),
        F.count_if(F.col("d") < 0).alias("n_negative"),
        F.count_if(F.col("d") == 0).alias("n_zero"),
    )
    return all_groups.join(c, groups, "left").fillna(0, ["n_pairs", "n_positive", "n_negative", "n_zero"])


def null_distribution(pairs: DataFrame, groups: Sequence[str] = PAIR_KEYS) -> DataFrame:
    """Exact null distribution of W+ for each group whose p-value is exact.

    A group qualifies with 1 <= n <= 50 non-zero differences, no zero and no
    tied magnitudes. One row per ``w`` in 0..n(n+1)/2 with the number of subsets
    of {1..n} summing to ``w`` and the cumulative share up to ``w``. At most 1276
    rows per group, so the cumulative window is small.
    """
    groups = list(groups)
    d = with_d(pairs)
    counts = group_counts(d, groups)
    ties = magnitude_counts(d, groups).groupBy(*groups).agg(F.max("t").alias("_max_t"))
    ok = counts.join(ties, groups, "left").where(
        (F.col("n_nonzero") >= 1)
        & (F.col("n_nonzero") <= EXACT_MAX_N)
        & (F.col("n_pairs") == F.col("n_nonzero"))
        & (F.col("_max_t") <= 1)
    )
    n = F.col("n_nonzero").cast("int")
    dist = ok.select(*groups, n.alias("n"), F.posexplode(subset_sum_counts(n)).alias("w", "n_subsets"))
    cum = F.sum("n_subsets").over(Window.partitionBy(*groups).orderBy("w").rowsBetween(Window.unboundedPreceding, 0))
    return dist.select(
        *groups,
        "n",
        F.col("w").cast("int").alias("w"),
        "n_subsets",
        (cum.cast("double") / F.pow(F.lit(2.0), F.col("n").cast("double"))).alias("cum_share"),
    )
