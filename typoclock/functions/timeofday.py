"""Local wall-clock time and time-of-day buckets, without the session time zone.

A post's local time is its UTC instant (epoch milliseconds) shifted by the
author's UTC offset in seconds. The result is a ``TIMESTAMP_NTZ``: it is computed
by adding milliseconds to the NTZ epoch, so neither the session time zone nor
daylight saving can move it, and ``time_zone`` labels are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bucket labels by six-hour block of the local day: hours 0-5, 6-11, 12-17, 18-23.
BUCKETS = ("night", "morning", "afternoon", "evening")

# Order used to pair buckets in the comparison (first before second).
PAIR_ORDER = ("morning", "afternoon", "evening", "night")

# An integer numeral: optional minus sign and ASCII digits, nothing else.
INTEGER_NUMERAL = r"\A-?[0-9]+\z"

# Milliseconds from the epoch that a timestamp, 64-bit microseconds, can hold on either side.
_MAX_MS = 9_223_372_036_854_775

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_millis(timestamp_ms: Column | str) -> Column:
    """``timestamp_ms`` as BIGINT when it is an integer numeral within range, else null."""
    c = _as_col(timestamp_ms)
    return F.when(c.rlike(INTEGER_NUMERAL), c.try_cast("bigint"))


def local_timestamp(timestamp_ms: Column | str, utc_offset: Column | str) -> Column:
    """Wall-clock ``TIMESTAMP_NTZ`` at millisecond precision, or null."""
    ms = epoch_millis(timestamp_ms)
    shift = F.try_multiply(_as_col(utc_offset), F.lit(1000))
    return timestamp_of(F.try_add(ms, shift))


def timestamp_of(ms: Column) -> Column:
    """``TIMESTAMP_NTZ`` that lies ``ms`` milliseconds after the epoch, or null beyond what the type holds."""
    return F.when(ms.between(-_MAX_MS, _MAX_MS), F.timestamp_add("MILLISECOND", ms, F.expr(_EPOCH_NTZ)))


def bucket_index(hour: Column | str) -> Column:
    """0 for night, 1 morning, 2 afternoon, 3 evening."""
    return F.floor(_as_col(hour) / 6).cast("int")


def bucket_label(hour: Column | str) -> Column:
    """Bucket of a local hour; null for a null hour."""
    return F.get(F.array(*map(F.lit, BUCKETS)), bucket_index(hour))


def with_time_of_day(df, timestamp_col: str = "timestamp_ms", offset_col: str = "utc_offset"):
    """Add ``ts``, ``hour``, ``minute``, ``second`` and ``time_bucket``."""
    ts = local_timestamp(timestamp_col, offset_col)
    return (
        df.withColumn("ts", ts)
        .withColumns(
            {
                "hour": F.hour("ts"),
                "minute": F.minute("ts"),
                "second": F.second("ts"),
            }
        )
        .withColumn("time_bucket", bucket_label("hour"))
    )
