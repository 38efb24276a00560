"""Streaming ingest of raw archive lines and running line-kind counts.

The source is a folder that receives archive line files over time (Parquet files
of ``archive_file, line_no, line``, or raw JSON-lines files read through
:func:`typoclock.sources.archive.read_archive_text` upstream). Files are picked
up oldest first, a whole file per micro-batch at most, so a file is never half
visible; progress is kept in the query's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from typoclock.sources import archive
from typoclock.streaming import sinks


def line_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Streaming DataFrame of archive lines arriving in ``folder``."""
    return (
        spark.readStream.schema(archive.LINE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def start_ingest(lines: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Parse each micro-batch into ``out_dir/posts`` and ``out_dir/quarantine``.

    Both writes are keyed by batch id, so a replayed batch replaces its earlier
    attempt: every line ends up in the sinks exactly once.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        parsed = archive.parse_lines(batch).where(F.col("kind") != "blank")
        sinks.write_batch(parsed.select(*archive.INGEST_COLUMNS), f"{out_dir}/posts", batch_id)
        sinks.write_batch(archive.malformed_lines(batch), f"{out_dir}/quarantine", batch_id)

    w = lines.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    df = sinks.read_table(spark, f"{out_dir}/posts")
    if df is None:
        df = archive.ingest(spark.createDataFrame([], archive.LINE_SCHEMA))
    return df.select(*archive.INGEST_COLUMNS)


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame | None:
    df = sinks.read_table(spark, f"{out_dir}/quarantine")
    return None if df is None else df.select("archive_file", "line_no", "line")


def start_line_report(lines: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True):
    """Running per-day line counts by kind, upserted by day; malformed lines to a quarantine sink.

    Two queries over the same source: a stateful aggregation in update mode
    (Spark keeps the per-day counts in its state store) whose changed rows are
    upserted, and a file sink of malformed lines (exactly once via its log).
    """
    p = archive.parse_lines(lines)
    counts = p.groupBy("source_day").agg(
        F.count(F.lit(1)).alias("n_lines"),
        *[F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in archive.LINE_KINDS],
    )

    def each(batch: DataFrame, batch_id: int) -> None:
        sinks.upsert_batch(batch, f"{out_dir}/report", batch_id)

    w1 = (
        counts.writeStream.outputMode("update")
        .foreachBatch(each)
        .option("checkpointLocation", f"{checkpoint}/report")
    )
    w2 = (
        archive.malformed_lines(lines)
        .writeStream.format("parquet")
        .option("path", f"{out_dir}/quarantine")
        .option("checkpointLocation", f"{checkpoint}/quarantine")
    )
    if available_now:
        w1, w2 = w1.trigger(availableNow=True), w2.trigger(availableNow=True)
    return w1.start(), w2.start()


def read_line_report(spark: SparkSession, out_dir: str) -> DataFrame:
    df = sinks.read_latest(spark, f"{out_dir}/report", ["source_day"])
    if df is None:
        df = archive.line_counts_by_day(spark.createDataFrame([], archive.LINE_SCHEMA))
    return df.select("source_day", "n_lines", *[f"n_{k}" for k in archive.LINE_KINDS])
