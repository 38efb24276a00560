"""Study cohort: language and offset filters, local-time buckets, activity.

A user-day is *active* when the user posted in at least ``min_buckets`` of the
four local time buckets on that archive day. Activity is counted per
``(source_day, user_id)``: days are archive folders, so a user never combines
across days, and a user-day may span two local dates.

Activity is a map-side-combined aggregation: each post contributes one bit
(1 << bucket index), ``bit_or`` merges them and ``bit_count`` gives the number
of buckets. The posts are then joined back to the active user-days with
:func:`typoclock.operators.skew.salted_join`, because one account can write a
large share of all posts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typoclock.functions.timeofday import bucket_index, epoch_millis, with_time_of_day
from typoclock.operators.skew import heavy_keys, salted_join
from typoclock.sources.tweets import FLAT_COLUMNS

DEFAULT_LANGS = ("en", "nl")
DEFAULT_MIN_BUCKETS = 2

TIME_COLUMNS = ("ts", "hour", "minute", "second")
COHORT_COLUMNS = FLAT_COLUMNS + TIME_COLUMNS + ("time_window_count", "time_bucket")
USER_DAY = ("source_day", "user_id")


def filter_languages(posts: DataFrame, langs: Sequence[str] = DEFAULT_LANGS) -> DataFrame:
    """Keep posts whose ``lang`` equals one of ``langs`` exactly (case and spaces matter)."""
    return posts.where(F.col("lang").isin(list(langs)))


def filter_has_offset(posts: DataFrame) -> DataFrame:
    """Keep posts whose author has a UTC offset (0 included)."""
    return posts.where(F.col("utc_offset").isNotNull())


def study_posts(flat: DataFrame, langs: Sequence[str] = DEFAULT_LANGS) -> DataFrame:
    """Language and offset filters, then local time and bucket columns."""
    return with_time_of_day(filter_has_offset(filter_languages(flat, langs)))


def user_day_buckets(timed: DataFrame) -> DataFrame:
    """``(source_day, user_id, buckets, n_posts)`` over rows with a bucket and a user; ``buckets`` has one bit per bucket."""
    bit = F.call_function("shiftleft", F.lit(1), bucket_index("hour"))
    return (
        timed.where(F.col("time_bucket").isNotNull() & F.col("user_id").isNotNull())
        .groupBy(*USER_DAY)
        .agg(F.bit_or(bit).alias("buckets"), F.count(F.lit(1)).alias("n_posts"))
    )


def counted_buckets(user_days: DataFrame) -> DataFrame:
    """``(source_day, user_id, n_buckets, n_posts)`` from :func:`user_day_buckets`."""
    return user_days.select(*USER_DAY, F.bit_count("buckets").cast("int").alias("n_buckets"), "n_posts")


def user_day_activity(timed: DataFrame) -> DataFrame:
    """``(source_day, user_id, n_buckets, n_posts)`` over rows with a bucket and a user."""
    return counted_buckets(user_day_buckets(timed))


def keep_active_users(
    timed: DataFrame,
    min_buckets: int = DEFAULT_MIN_BUCKETS,
    *,
    activity: DataFrame | None = None,
    skew: dict | None = None,
) -> DataFrame:
    """Rows of active user-days, with ``time_window_count``; rows without a bucket drop.

    ``activity`` may be passed when the caller already has it. ``skew`` holds
    keyword arguments for :func:`heavy_keys`.
    """
    usable = timed.where(F.col("time_bucket").isNotNull() & F.col("user_id").isNotNull())
    act = activity if activity is not None else user_day_activity(timed)
    active = act.where(F.col("n_buckets") >= min_buckets)
    heavy = heavy_keys(active, USER_DAY, "n_posts", **(skew or {}))
    joined = salted_join(
        usable,
        active.select(*USER_DAY, F.col("n_buckets").alias("time_window_count")),
        USER_DAY,
        heavy,
        salt_cols=("id", "archive_file", "timestamp_ms", "text"),
    )
    return joined.select(*COHORT_COLUMNS)


def select_cohort(
    flat: DataFrame,
    langs: Sequence[str] = DEFAULT_LANGS,
    min_buckets: int = DEFAULT_MIN_BUCKETS,
    skew: dict | None = None,
) -> DataFrame:
    """The study cohort from flat posts (see module docstring)."""
    timed = study_posts(flat, langs).where(epoch_millis("timestamp_ms").isNotNull())
    return keep_active_users(timed, min_buckets, skew=skew)
