"""Word lists: the ``word_entries`` table or plain text files, one entry per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_word_entries(spark: SparkSession, path: str) -> DataFrame:
    """``(lang, line_no, entry)`` rows of a stored word-list table."""
    return spark.read.parquet(path).select("lang", "line_no", "entry")


def read_word_list_text(spark: SparkSession, path: str, lang: str) -> DataFrame:
    """A UTF-8 word-list file as ``(lang, line_no, entry)``; a word list is a small, fixed input."""
    whole = spark.read.text(path, wholetext=True)
    lines = F.split(F.regexp_replace("value", r"\n\z", ""), r"\n")
    return whole.select(F.posexplode(lines).alias("_p", "entry")).select(
        F.lit(lang).alias("lang"), (F.col("_p") + 1).cast("int").alias("line_no"), "entry"
    )
