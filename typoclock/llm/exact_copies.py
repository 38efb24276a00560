"""Exact deduplication: a Bloom filter of repeated hashes lets unique documents pass without a shuffle.

The first pass counts filter slots, narrow numbers only, and keeps the slots that
were hit twice or more as bitmaps. The second pass tests each document's hash
against these bitmaps: a document with a slot that was hit once has no copy and
passes straight through. Only the others are grouped by the SHA-256 of their
normalised text, so a false positive of the filter costs a shuffled row but never
changes a result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from typoclock.llm.tables import stored

BITMAP_BITS = 32_768  # bits of one bitmap that Spark's bitmap functions build
BITS_PER_ROW = 24
MAX_BITMAPS = 16_384  # 64 MB: the largest filter that is broadcast


def normalised(text: Column) -> Column:
    """Runs of ASCII white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _slots(digest: Column, n_bitmaps: int) -> tuple[Column, Column, Column]:
    """Bitmap number and two bit positions in it, all from the digest's own bits."""
    part = lambda start: F.conv(F.substring(digest, start, 8), 16, 10).cast("long")
    return part(1) % n_bitmaps, part(9) % BITMAP_BITS, part(17) % BITMAP_BITS


def repeated_slots(digests: DataFrame, n_bitmaps: int) -> DataFrame:
    """Bitmaps (``bitmap_no``, ``bits``) of the filter slots that two or more rows hit; at most ``n_bitmaps`` rows of 4 KB."""
    bitmap, first, second = _slots(F.col("text_sha256"), n_bitmaps)
    slots = digests.select(bitmap.alias("bitmap_no"), F.explode(F.array_distinct(F.array(first, second))).alias("bit"))
    return (
        slots.groupBy("bitmap_no", "bit")
        .count()
        .where("count > 1")
        .groupBy("bitmap_no")
        .agg(F.bitmap_construct_agg("bit").alias("bits"))
    )


def _bit_is_set(bits: Column, position: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bits, (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.shiftright(byte, 0).bitwiseAND(F.element_at(F.array(*[F.lit(1 << k) for k in range(8)]), (position % 8).cast("int") + 1)) != 0


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add to every row the copy of its text that stays.

    Added columns: ``keep_id`` (smallest id among rows whose normalised texts are
    equal), ``group_size``, ``kept`` and ``text_sha256``; columns of ``docs`` with
    these names are replaced. Null and empty texts are copies of each other. Ids
    are expected to be unique and not null: rows that share the kept id all stay.
    An empty table gives an empty result.
    """
    docs = docs.drop("keep_id", "group_size", "kept", "text_sha256")
    digest = F.sha2(normalised(F.col(text_col)), 256)
    digests = stored(docs.select(F.col(id_col).alias("_id"), digest.alias("text_sha256")), "digests")
    n_bitmaps = min(MAX_BITMAPS, max(1, digests.count() * BITS_PER_ROW // BITMAP_BITS))
    repeated = stored(repeated_slots(digests, n_bitmaps), "repeated-slots").withColumnsRenamed(
        {"bitmap_no": "_bitmap_no", "bits": "_bits"}
    )

    def with_filter(rows: DataFrame) -> DataFrame:
        bitmap, first, second = _slots(F.col("text_sha256"), n_bitmaps)
        hit = _bit_is_set(F.col("_bits"), first) & _bit_is_set(F.col("_bits"), second)
        return (
            rows.join(F.broadcast(repeated), bitmap == F.col("_bitmap_no"), "left")
            .withColumn("_maybe_repeated", F.coalesce(hit, F.lit(False)))
            .drop("_bitmap_no", "_bits")
        )

    groups = stored(
        with_filter(digests)
        .where("_maybe_repeated")
        .groupBy(F.col("text_sha256").alias("_digest"))
        .agg(F.min("_id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1"),
        "copy-groups",
    )
    rows = with_filter(docs.withColumn("text_sha256", digest))
    unique = rows.where("not _maybe_repeated").withColumns(
        {"keep_id": F.col(id_col), "group_size": F.lit(1).cast("long")}
    )
    tested = rows.where("_maybe_repeated").join(groups, F.col("text_sha256") == F.col("_digest"), "left").drop("_digest")
    tested = tested.withColumns(
        {"keep_id": F.coalesce("keep_id", id_col), "group_size": F.coalesce("group_size", F.lit(1).cast("long"))}
    )
    return (
        unique.unionByName(tested)
        .drop("_maybe_repeated")
        .withColumn("kept", F.coalesce(F.col(id_col) == F.col("keep_id"), F.lit(True)))
    )
