"""Parsed archive records (the ``tweets`` table) and the flat post view.

A record carries top-level ``id``, ``text``, ``lang``, ``timestamp_ms`` and a
nested ``user`` struct, plus ``archive_file``, the archive path
``YYYY-MM/DD/HH/MM.json.bz2`` it was read from. The archive day of a record is
that path's ``YYYY-MM/DD`` folder, not the post's creation date.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

USER_TYPE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("lang", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("verified", T.BooleanType()),
        T.StructField("time_zone", T.StringType()),
        T.StructField("utc_offset", T.LongType()),
    ]
)

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("timestamp_ms", T.StringType()),
        T.StructField("user", USER_TYPE),
        T.StructField("archive_file", T.StringType()),
    ]
)

# Records that also say which posts they answer, copy or delete.
LINKED_RECORD_SCHEMA = T.StructType(
    [
        *RECORD_SCHEMA.fields,
        T.StructField("reply_to", T.LongType()),
        T.StructField("retweet_of", T.LongType()),
        T.StructField("deleted_id", T.LongType()),
    ]
)

# The ten post fields in study order, then the archive day and file.
POST_COLUMNS = (
    "id",
    "text",
    "lang",
    "user_lang",
    "user_id",
    "username",
    "verified",
    "timestamp_ms",
    "time_zone",
    "utc_offset",
)
FLAT_COLUMNS = POST_COLUMNS + ("source_day", "archive_file")

# Leading 'YYYY-MM/DD/' of an archive path.
_ARCHIVE_DAY = r"^(?!0000)[0-9]{4}-[0-9]{2}/[0-9]{2}/"


def archive_day(path: Column | str) -> Column:
    """The archive day ``YYYY-MM-DD`` of an archive path, as DATE (null if absent)."""
    c = F.col(path) if isinstance(path, str) else path
    ymd = F.concat(F.substring(c, 1, 7), F.lit("-"), F.substring(c, 9, 2))
    return F.when(c.rlike(_ARCHIVE_DAY), ymd.try_cast("date"))


def of_days(days: Iterable[dt.date], path_col: str = "archive_file") -> Column:
    """Whether an archive path lies in the folder of one of ``days``, without parsing its date."""
    return F.substring(path_col, 1, 11).isin([f"{d:%Y-%m/%d}/" for d in days])


def _as_date(day) -> dt.date:
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))


def day_range_filter(first_day=None, last_day=None, path_col: str = "archive_file") -> Column | None:
    """Predicate on the archive path selecting archive days in [first_day, last_day].

    Written as a string range on ``archive_file`` so that Parquet row-group
    statistics can skip other days; callers still filter on ``source_day`` for
    exactness.
    """
    preds = []
    if first_day is not None:
        d = _as_date(first_day)
        preds.append(F.col(path_col) >= F.lit(f"{d:%Y-%m}/{d:%d}/"))
    if last_day is not None:
        d = _as_date(last_day) + dt.timedelta(days=1)
        preds.append(F.col(path_col) < F.lit(f"{d:%Y-%m}/{d:%d}/"))
    if not preds:
        return None
    out = preds[0]
    for p in preds[1:]:
        out = out & p
    return out


def read_tweets(spark: SparkSession, path: str) -> DataFrame:
    """Read parsed archive records with the declared schema (no inference)."""
    return spark.read.schema(RECORD_SCHEMA).parquet(path)


def read_linked_tweets(spark: SparkSession, path: str) -> DataFrame:
    """Read archive records that hold links between posts."""
    return spark.read.schema(LINKED_RECORD_SCHEMA).parquet(path)


def flatten(records: DataFrame, *links: str) -> DataFrame:
    """Records to the ten flat post fields, any ``links`` columns, ``source_day`` and ``archive_file``."""
    return records.select(
        "id",
        "text",
        "lang",
        F.col("user.lang").alias("user_lang"),
        F.col("user.id").alias("user_id"),
        F.col("user.name").alias("username"),
        F.col("user.verified").alias("verified"),
        "timestamp_ms",
        F.col("user.time_zone").alias("time_zone"),
        F.col("user.utc_offset").alias("utc_offset"),
        *links,
        archive_day("archive_file").alias("source_day"),
        "archive_file",
    )


def flatten_days(records: DataFrame, first_day=None, last_day=None) -> DataFrame:
    """Flat posts of the archive days in [first_day, last_day] (inclusive; None = open)."""
    pred = day_range_filter(first_day, last_day)
    if pred is not None:
        records = records.where(pred)
    flat = flatten(records)
    if first_day is not None:
        flat = flat.where(F.col("source_day") >= F.lit(_as_date(first_day)))
    if last_day is not None:
        flat = flat.where(F.col("source_day") <= F.lit(_as_date(last_day)))
    return flat
