"""Jobs over the raw archive: ingest, validation reports and quarantines.

Every job takes ``(spark, data_dir)``: ``data_dir`` holds the ``tweets``,
``archive_lines`` and ``word_entries`` Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from typoclock.functions.timeofday import epoch_millis
from typoclock.plans.study import table_path
from typoclock.sources import archive
from typoclock.sources.storage import new_run_dir, read_days, write_by_day
from typoclock.sources.tweets import archive_day, flatten, flatten_days, read_tweets

STUDY_FIRST_DAY = "2017-01-01"
STUDY_LAST_DAY = "2017-01-07"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return archive.read_archive_lines(spark, table_path(data_dir, "archive_lines"))


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_tweets(spark, table_path(data_dir, "tweets"))


# ---------------------------------------------------------------- ingest


def _parsed_once(lines: DataFrame, out_dir: str) -> DataFrame:
    """Parse the lines into ``out_dir/lines`` and set malformed ones aside in ``out_dir/quarantine``."""
    parsed = archive.parse_lines(lines).withColumn("line", F.when(F.col("kind") == "malformed", F.col("line")))
    parsed.write.mode("overwrite").parquet(f"{out_dir}/lines")
    stored = lines.sparkSession.read.parquet(f"{out_dir}/lines")
    bad = stored.where(F.col("kind") == "malformed").select("archive_file", "line_no", "line")
    bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return stored


def ingest_archive(lines: DataFrame, out_dir: str) -> DataFrame:
    """Parse archive lines once and store them under ``out_dir``; returns the flat records.

    ``lines``: records with their line's kind; ``quarantine``: malformed lines with
    their file and line number; ``line_counts``: per-day lines read and of each kind.
    """
    stored = _parsed_once(lines, out_dir)
    write_by_day(archive.count_kinds(stored), f"{out_dir}/line_counts")
    return stored.where(F.col("kind") != "blank").select(*archive.INGEST_COLUMNS)


def archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat post records from raw archive lines, one per non-blank line.

    Stores records, the malformed-line quarantine and per-day line counts in a
    fresh run folder.
    """
    return ingest_archive(_lines(spark, data_dir), new_run_dir(spark, "ingest"))


def malformed_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per archive day: lines by kind (blank, malformed, delete, limit, post, other).

    The malformed lines are written to a quarantine table in a fresh run folder.
    """
    return archive.count_kinds(_parsed_once(_lines(spark, data_dir), new_run_dir(spark, "lines")))


def flatten_tweets(
    spark: SparkSession, data_dir: str, first_day=STUDY_FIRST_DAY, last_day=STUDY_LAST_DAY
) -> DataFrame:
    """The ten post fields plus archive day and file, for a range of archive days."""
    return flatten_days(_records(spark, data_dir), first_day, last_day)


# ---------------------------------------------------------------- validation

QUARANTINE_REASONS = ("bad_timestamp", "no_id", "no_lang", "no_text", "no_user", "no_user_id")


def record_reasons(records: DataFrame) -> DataFrame:
    """Records with ``reasons``: the sorted failed checks (empty when usable)."""
    checks = [
        ("bad_timestamp", epoch_millis("timestamp_ms").isNull()),
        ("no_id", F.col("id").isNull()),
        ("no_lang", F.col("lang").isNull()),
        ("no_text", F.col("text").isNull()),
        ("no_user", F.col("user").isNull()),
        ("no_user_id", F.col("user").isNotNull() & F.col("user.id").isNull()),
    ]
    reasons = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull()
    )
    return records.withColumn("reasons", reasons)


def quarantine_records(records: DataFrame, out_dir: str) -> DataFrame:
    """Store failing records with reasons, passing records unchanged, and per-day counts.

    Writes ``quarantine`` and ``clean`` (both by archive day) and ``record_counts``
    under ``out_dir``; returns the stored quarantine read back.
    """
    r = record_reasons(records).withColumn("source_day", archive_day("archive_file"))
    failing = F.size("reasons") > 0
    write_by_day(r.where(failing), f"{out_dir}/quarantine")
    write_by_day(r.where(~failing).drop("reasons"), f"{out_dir}/clean")
    counts = r.groupBy("source_day").agg(
        F.count_if(~failing).alias("n_passing"), F.count_if(failing).alias("n_failing")
    )
    write_by_day(counts, f"{out_dir}/record_counts")
    return read_days(records.sparkSession, f"{out_dir}/quarantine", None, r.schema)


def invalid_record_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records unusable for the study, each with the sorted list of failed checks.

    Stores the quarantine, the clean records and per-day counts in a fresh run
    folder and returns the stored quarantine.
    """
    stored = quarantine_records(_records(spark, data_dir), new_run_dir(spark, "records"))
    return stored.select("id", "archive_file", "reasons")


def repeated_post_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post ids present in more than one record, with file/day spread and sameness.

    ``identical``: all rows agree in every column but ``archive_file`` (nulls
    equal), tested as min == max of the record struct, so no group is collected.
    """
    records = _records(spark, data_dir).where(F.col("id").isNotNull())
    rec = F.struct("text", "lang", "timestamp_ms", "user")
    return (
        records.groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("archive_file").alias("n_files"),
            F.count_distinct(archive_day("archive_file")).alias("n_days"),
            F.min(rec).alias("_lo"),
            F.max(rec).alias("_hi"),
        )
        .where(F.col("n_rows") > 1)
        .select("id", "n_rows", "n_files", "n_days", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"))
    )


def late_post_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per archive day: rows by whole days between the UTC creation date and the archive day."""
    flat = flatten(_records(spark, data_dir))
    ms = epoch_millis("timestamp_ms")
    # Whole days as a number: a date would end before the largest timestamps do.
    created = F.floor(ms / F.lit(86_400_000).cast("decimal(20,0)"))
    return (
        flat.where(ms.isNotNull())
        .select("source_day", (F.unix_date("source_day") - created).try_cast("int").alias("days_late"))
        .groupBy("source_day", "days_late")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def language_tag_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post language tag against author language tag: rows and distinct users per pair."""
    flat = flatten(_records(spark, data_dir)).where(F.col("id").isNotNull())
    return flat.groupBy("lang", "user_lang").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("user_id").alias("n_users")
    )
