"""One job per operator: each reads its table in a folder and returns the operator's whole result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from typoclock.llm import credentials, decontamination, exact_copies, html_text, language_model, near_copies, packing, quality, repeated_passages, toxicity
from typoclock.llm import personal_data as pii
from typoclock.llm.tables import read_table
from typoclock.operators.spelling import broadcast_checked

GOOD_FROM = 0.3  # quality score from which a document counts as good
BROADCAST_IDS = 2_000_000
TOXIC_FROM = 0.3  # toxicity score from which a document counts as toxic


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The copy that stays for every document, texts being equal up to white space."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return exact_copies.mark_copies(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def domain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more each document reads like those labelled good than like the whole corpus."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    good = read_table(spark, data_dir, "labels").where("quality = 1").select("doc_id", F.lit(True).alias("is_target"))
    # Ids are broadcast while they are few enough, so that the texts need no shuffle to meet them.
    docs = docs.join(broadcast_checked(good, BROADCAST_IDS), "doc_id", "left").withColumn("is_target", F.coalesce("is_target", F.lit(False)))
    models = language_model.fit_models(docs)
    return language_model.score_documents(docs, models, target_col="is_target").drop("text", "is_target")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts per pattern, a digest of the patterns' spans, and all spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    ratios = credentials.train_markov(credentials.labelled_samples(docs))
    base = F.filter("secrets", lambda s: s["kind"] < 3)
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return credentials.find_secrets(docs, ratios).select(
        "doc_id",
        *[count(k).alias(f"n_{name}") for k, name in enumerate(credentials.KINDS[:3])],
        F.sha2(credentials.span_list(base), 256).alias("base_sha256"),
        credentials.span_list(F.col("secrets")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; labels of a fifth of the documents, chosen by id, are held out for measuring."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read_table(spark, data_dir, "labels").where(~held_out).select("doc_id", "quality")
    model = quality.fit_quality(docs, labels)
    scored = quality.score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return html_text.extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents in training sequences, with a checksum of each piece's token ids."""
    pieces = packing.pack(read_table(spark, data_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain at least half of a benchmark item, in whatever order."""
    return decontamination.contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near-copies of every document, and how many links hold it there."""
    return near_copies.near_copies(read_table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts per pattern, a digest of the patterns' spans, and all spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = pii.find_personal_data(docs, pii.fit_chains(pii.labelled_chains(docs)))
    name = lambda kind: F.element_at(F.array(*map(F.lit, pii.KINDS)), kind + 1)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s["kind"]), s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(k).alias(f"n_{kind}") for k, kind in enumerate(pii.KINDS)],
        F.sha2(listed(F.col("found")), 256).alias("base_sha256"),
        listed(F.array_sort(F.concat("found", "added"))).alias("spans"),
    )


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that occur more than once."""
    left = repeated_passages.remove_repeats(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; labels of a quarter of the documents, chosen by id, are held out for measuring."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = read_table(spark, data_dir, "labels").where(~held_out).select("doc_id", "toxic")
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "terms")
