"""Jobs for text cleaning, tokens and dictionaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from typoclock.functions.text import clean_text
from typoclock.operators import spelling
from typoclock.plans.study import Study, read_word_entries, table_path
from typoclock.sources.storage import new_run_dir
from typoclock.sources.tweets import read_tweets


def _clean(spark: SparkSession, data_dir: str, mode: str) -> DataFrame:
    records = read_tweets(spark, table_path(data_dir, "tweets"))
    return records.select("id", "archive_file", "text", clean_text("text", mode).alias("clean_text"))


def clean_text_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Study cleaning of every record's text (greedy tag spans)."""
    return _clean(spark, data_dir, "span")


def clean_text_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token-mode cleaning of every record's text (links and tag tokens only)."""
    return _clean(spark, data_dir, "token")


def tokenize_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token occurrences of the cleaned cohort text, with 1-based positions."""
    return Study.from_dir(spark, data_dir).tokens.select(*spelling.TOKEN_COLUMNS)


def token_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct checkable tokens per language with occurrence and post counts."""
    return spelling.vocabulary(Study.from_dir(spark, data_dir).tokens, with_posts=True)


def dictionary_build(spark: SparkSession, data_dir: str, mode: str = "span") -> DataFrame:
    """Cleaned, distinct ``(lang, word)`` from the raw word lists, stored for reuse and read back."""
    path = f"{new_run_dir(spark, 'dictionary')}/dictionary"
    return store_dictionary(read_word_entries(spark, data_dir), path, mode)


def store_dictionary(entries: DataFrame, path: str, mode: str = "span") -> DataFrame:
    """Prepare the dictionary once and store it for reuse across days; returns it read back."""
    spelling.prepare_dictionary(entries, mode).write.mode("overwrite").parquet(path)
    return entries.sparkSession.read.parquet(path)


def dictionary_entry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word-list entry with its cleaned word and kept/duplicate/empty status."""
    return spelling.dictionary_audit(read_word_entries(spark, data_dir))


def unchecked_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkable tokens with no dictionary word within the limits, with occurrences."""
    s = Study.from_dir(spark, data_dir)
    known = s.nearest.select("lang", F.col("tweet_word").alias("token"))
    return s.vocabulary.join(known, ["lang", "token"], "left_anti").select("lang", "token", "occurrences")
