"""Per-user bucket means and paired samples.

All of these are map-side-combined aggregations. Pairing needs no self-join:
each user-day has at most four bucket means, so one aggregation puts them side
by side (the *wide* table) and the six bucket pairs are read off that row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typoclock.functions.timeofday import PAIR_ORDER

# The six bucket pairs, first bucket before second in PAIR_ORDER.
BUCKET_PAIRS = tuple(
    (a, b) for i, a in enumerate(PAIR_ORDER) for b in PAIR_ORDER[i + 1 :]
)

MEAN_COLUMNS = ("source_day", "user_id", "time_bucket", "avg_mistake_ratio")
PAIR_COLUMNS = ("bucket_1", "bucket_2", "source_day", "user_id", "avg_1", "avg_2", "diff")


def bucket_means(scored: DataFrame, extra_keys: tuple[str, ...] = (), with_posts: bool = False) -> DataFrame:
    """Plain mean of ``mistake_ratio`` per ``(source_day, user_id, [extra], time_bucket)``, with ``n_posts`` if asked for."""
    keys = ("source_day", "user_id") + tuple(extra_keys) + ("time_bucket",)
    posts = [F.count(F.lit(1)).alias("n_posts")] * with_posts
    return scored.groupBy(*keys).agg(F.avg("mistake_ratio").alias("avg_mistake_ratio"), *posts)


def wide_means(means: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per user-day (and ``extra_keys``) with ``avg_mistake_ratio_<bucket>`` for the four buckets."""
    return means.groupBy("source_day", "user_id", *extra_keys).agg(
        *[
            F.max(F.when(F.col("time_bucket") == b, F.col("avg_mistake_ratio"))).alias(f"avg_mistake_ratio_{b}")
            for b in PAIR_ORDER
        ]
    )


def paired_differences(means: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """For each bucket pair, each user-day with both buckets: the two means and their difference."""
    wide = wide_means(means, extra_keys)
    pairs = F.array(
        *[
            F.struct(
                F.lit(a).alias("bucket_1"),
                F.lit(b).alias("bucket_2"),
                F.col(f"avg_mistake_ratio_{a}").alias("avg_1"),
                F.col(f"avg_mistake_ratio_{b}").alias("avg_2"),
            )
            for a, b in BUCKET_PAIRS
        ]
    )
    return (
        wide.select("source_day", "user_id", *extra_keys, F.explode(pairs).alias("p"))
        .where(F.col("p.avg_1").isNotNull() & F.col("p.avg_2").isNotNull())
        .select(
            "p.bucket_1",
            "p.bucket_2",
            *extra_keys,
            "source_day",
            "user_id",
            "p.avg_1",
            "p.avg_2",
            (F.col("p.avg_1") - F.col("p.avg_2")).alias("diff"),
        )
    )


def bucket_summary(means: DataFrame, keys=("source_day", "time_bucket"), count_name: str = "n_users") -> DataFrame:
    """Number of means and the mean of means per ``keys``."""
    return means.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name),
        F.avg("avg_mistake_ratio").alias("mean_avg_ratio"),
    )


def _pair_array():
    return F.array(*[F.struct(F.lit(a).alias("bucket_1"), F.lit(b).alias("bucket_2")) for a, b in BUCKET_PAIRS])


def pair_frame(spark) -> DataFrame:
    """The six bucket pairs as a two-column table (the test's row dimension)."""
    return spark.range(1).select(F.inline(_pair_array()))


def with_all_pairs(df: DataFrame) -> DataFrame:
    """Each row of ``df`` repeated for the six bucket pairs."""
    return df.select("*", F.inline(_pair_array()))
