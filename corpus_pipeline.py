"""From raw documents to packed training sequences, one operator per stage.

Every stage takes the documents that the stage before it kept and returns the ones
it keeps, with the same columns; the last returns pieces of token sequences. Each
stage's result is stored, so a failed run repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from typoclock.llm import decontamination, exact_copies, near_copies, packing, quality
from typoclock.llm.jobs import GOOD_FROM
from typoclock.llm.tables import read_table, stored


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that the classifier, trained on the labelled ones, does not reject."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    model = quality.fit_quality(docs, labels)
    return quality.score_quality(docs, model).where(f"score >= {GOOD_FROM}").drop("score")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of all documents whose texts are equal up to white space."""
    return exact_copies.mark_copies(docs).where("kept").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near-copies."""
    return docs.join(near_copies.near_copies(docs).where("doc_id != class_id"), "doc_id", "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that cover no benchmark item."""
    leaks = decontamination.contaminated(docs, read_table(spark, data_dir, "benchmark"))
    return docs.join(leaks, "doc_id", "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into sequences for training."""
    return packing.pack(docs)


STAGES = [
    ("quality", drop_low_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
