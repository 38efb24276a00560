"""Stored outputs: per-day Parquet tables, single-file CSV reports, run folders.

Daily outputs are Parquet folders partitioned by ``source_day``. A day is
written with dynamic partition overwrite, so rewriting day D replaces exactly
D's files and leaves other days alone; Spark's commit protocol makes a day's
files appear only when its write job commits. Reading back with a list of days
filters on the partition column, so only those days' folders are listed and read.

Run folders live under the shared folder the session names in
``spark.checkpoint.dir``; nothing is written to a machine-local path.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

DAY = "source_day"
DAY_PARTS = 16
NO_DAY = "__HIVE_DEFAULT_PARTITION__"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``)."""
    d = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
        )
    return d.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run's outputs under the shared folder."""
    return f"{shared_dir(spark)}/typoclock/{label}-{uuid.uuid4().hex[:12]}"


def as_date(day) -> dt.date:
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))


def write_by_day(df: DataFrame, path: str, day_col: str = DAY) -> None:
    """Write ``df`` partitioned by day, replacing only the days present in ``df``."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(day_col)
        .parquet(path)
    )


def write_day(df: DataFrame, path: str, day, day_col: str = DAY) -> None:
    """Write the rows of one day, replacing all that was stored for it, also when ``df`` is empty.

    A null day is the folder of rows without one.
    """
    name = NO_DAY if day is None else as_date(day).isoformat()
    df.drop(day_col).write.mode("overwrite").parquet(f"{path}/{day_col}={name}")


def write_days(df: DataFrame, path: str, days: Iterable, day_col: str = DAY) -> None:
    """Write the rows of several days at once, replacing all that was stored for them.

    Rows per day are counted while they are written; days that turn out to have none
    are emptied afterwards.
    """
    days = sorted({as_date(d) for d in days})
    if len(days) == 1:
        return write_day(df, path, days[0], day_col)
    seen = Observation()
    counts = [F.count_if(F.col(day_col) == F.lit(d)).alias(d.isoformat()) for d in days]
    # Each day goes to several files, as later steps read a small file with one task only.
    spread = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(DAY_PARTS))).hint("rebalance", day_col, "_part").drop("_part")
    write_by_day(spread.observe(seen, *counts), path, day_col)
    for day in days:
        if not seen.get.get(day.isoformat()):
            write_day(df.sparkSession.createDataFrame([], df.schema), path, day, day_col)


def read_stored(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The table at ``path``, or None when nothing was stored there."""
    reader = spark.read.option("basePath", path)
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise


def read_days(spark: SparkSession, path: str, days: Iterable | None = None, schema=None) -> DataFrame | None:
    """Read a day-partitioned table, restricted to ``days`` (partition pruning).

    When nothing was stored at ``path`` yet, returns an empty table of ``schema``, or
    None without one.
    """
    df = read_stored(spark, path, schema)
    if df is None:
        return None if schema is None else spark.createDataFrame([], schema)
    if days is not None:
        wanted = sorted({as_date(d) for d in days})
        df = df.where(F.col(DAY).isin(wanted)) if wanted else df.limit(0)
    return df


def write_single_csv(df: DataFrame, path: str) -> None:
    """Write a small report as one CSV file with a header row (no index column)."""
    df.coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def stored_days(spark: SparkSession, path: str) -> list[dt.date]:
    """Days listed in a small per-day table at ``path`` (one row per day)."""
    df = read_stored(spark, path)
    if df is None:
        return []
    return sorted(r[0] for r in df.select(DAY).distinct().collect())
