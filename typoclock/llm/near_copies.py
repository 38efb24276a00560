"""Near-duplicate documents by Order MinHash and banded alignment.

Every document is a sequence of five-word shingles, each labelled with how often it
occurred before. A sketch keeps the few smallest shingle hashes of one random order
and joins them in text order, so two documents agree on it when they share content
*and* sequence. Documents that agree on any sketch are candidates; aligning their
shingles decides.

Copies of one text are one candidate. In a bucket of few documents with the same sketch,
all pairs are compared. In a larger one each is compared with the leader, so work grows
with the number of documents. The leader is the document whose sketches most others
share: of an original and its edited copies that is the original, which is closer to
every copy than the copies are to each other.

The leader also finds the links between the others. Seen from it, a document is a set of
differences: shingles that it adds and shingles that it lacks. Two linked documents, not
both close to the leader, must have many differences in common, so some of the first
differences of each, in a fixed order, are the same. These are the keys to new buckets,
and no link between documents of one bucket is lost (``difference_keys``). That takes
away what many texts share, such as a long template, and leaves what only the copies have
in common. A further level does so once more, for templates within templates; what is
then still in one bucket, but not in one class, is compared pair by pair.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typoclock.llm.tables import stored
from typoclock.llm.words import mix, shingles, text_slices, texts_of, word_hashes
from typoclock.operators.spelling import broadcast_checked

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
SKETCHES = 16
MINIMA = 4
PAIRS_PER_TEXT = 2  # buckets with more pairs than this for each text get a leader
LEVELS = 2
BROADCAST_IDS = 2_000_000

_TOP = np.uint64(2**64 - 1)


def labelled_shingles(texts: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes that also tell how often the shingle occurred before in its document, and the offsets."""
    value, offsets = shingles(*word_hashes(texts), size)
    owner = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(offsets))
    key = mix(value ^ (owner * np.uint64(0xD6E8FEB86659FD93)))
    order = np.argsort(key, kind="stable")
    ordered = key[order]
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(key) else np.zeros(0, np.int64)
    number = np.arange(len(key)) - np.repeat(first, np.diff(np.append(first, len(key))))
    again = order[number > 0]
    value[again] = mix(value[again] + number[number > 0].astype(np.uint64) * np.uint64(0xA0761D6478BD642F))
    return value, offsets


def order_minhash(value: np.ndarray, offsets: np.ndarray, sketches: int = SKETCHES, minima: int = MINIMA) -> np.ndarray:
    """One row of ``sketches`` hashes per document with shingles; equal where the smallest shingles and their order are."""
    lengths = np.diff(offsets)
    full = np.flatnonzero(lengths)
    out = np.zeros((len(full), sketches), np.uint64)
    if not len(full):
        return out
    starts, lengths = offsets[full], lengths[full]
    owner = np.repeat(np.arange(len(full)), lengths)
    for k in range(sketches):
        rank = mix(value ^ np.uint64(0xE7037ED1A0B428DB * (k + 1) % 2**64))
        chosen = np.full((len(full), minima), len(value))
        for m in range(minima):
            least = np.minimum.reduceat(rank, starts)
            at = np.flatnonzero(rank == least[owner])
            at = at[least[owner[at]] != _TOP]
            chosen[owner[at], m] = at
            rank[at] = _TOP
        chosen.sort(axis=1)
        padded = np.append(value, np.uint64(0))
        for m in range(minima):
            out[:, k] = mix(out[:, k] * np.uint64(31) + padded[chosen[:, m]])
    return out


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = MIN_SIMILARITY) -> float:
    """Shingles in common and in the same order, as a share of all; 0 where it must be below ``least``.

    Texts this similar differ in few places, so matching shingles lie in a band
    around the diagonal: those outside it cannot be part of the alignment.
    """
    need = least * (len(a) + len(b)) / (1 + least)
    if min(len(a), len(b)) < need - 1e-9:
        return 0.0
    _, in_a, in_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    band = len(a) + len(b) - 2 * need
    near = np.abs(in_a - in_b) <= band
    if near.sum() < need - 1e-9:
        return 0.0
    path = in_b[near][np.argsort(in_a[near])]
    if (np.diff(path) > 0).all():
        common = len(path)
    else:
        ends: list[int] = []  # smallest end of an increasing path of each length
        for x in path.tolist():
            at = bisect_left(ends, x)
            ends[at : at + 1] = [x]
        common = len(ends)
    similarity = common / (len(a) + len(b) - common)
    return similarity if similarity >= least - 1e-12 else 0.0


def difference_keys(text: np.ndarray, leader: np.ndarray, least: float = MIN_SIMILARITY) -> tuple[np.ndarray, int, bool]:
    """The differences from the leader by which linked texts find ``text``; how many of them distant texts need; whether ``text`` is close.

    Let d(x, y) count the shingles that only one of two texts has. A text is close to the
    leader if d(x, leader) <= share * (|x| + |leader|), else distant; every link fulfils
    d(x, y) <= share * (|x| + |y|). Two texts have (d(x, leader) + d(y, leader) - d(x, y)) / 2
    differences from the leader in common, which for a link with a distant text is one at
    least. If n differences hold ``common`` ones, then in any fixed order one of the first
    n - common + 1 is among them. Added shingles come first, as fewer texts share them.
    """
    added, missing = np.setdiff1d(text, leader, assume_unique=True), np.setdiff1d(leader, text, assume_unique=True)
    n, share = len(added) + len(missing), (1 - least) / (1 + least)
    bound = share * (len(text) + len(leader))
    common = math.floor((n + share * (len(leader) - len(text))) / 2 + 1e-9) + 1  # with any distant text
    first = n - common + 1
    close = n <= bound + 1e-9
    if not close:  # close texts may have fewer differences in common with it
        common = max(1, math.ceil(max((n - bound) / 2, n - (1 / least - 1) * len(text)) - 1e-9))
    keys = np.concatenate([np.sort(added), np.sort(missing)])[: n - common + 1]
    return keys, min(first, len(keys)), close


def _sketched(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``content`` (hash of all shingles in order) and ``sketches``; documents without words have nulls."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            value, offsets = labelled_shingles(texts_of(batch, "text"))
            full = np.diff(offsets) > 0
            sketches = order_minhash(value, offsets).view(np.int64)
            place = np.arange(len(value)) - np.repeat(offsets[:-1], np.diff(offsets))
            content = np.zeros(len(full), np.int64)
            if full.any():
                content[full] = np.add.reduceat(mix(value + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), offsets[:-1][full]).view(np.int64)
            ends = np.concatenate([[0], np.cumsum(full) * sketches.shape[1]]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(content, mask=~full), pa.ListArray.from_arrays(pa.array(ends), pa.array(sketches.reshape(-1)))],
                ["doc_id", "content", "sketches"],
            )

    return docs.mapInArrow(run, "doc_id long, content long, sketches array<long>")


def _shared_buckets(rows: DataFrame, classes: DataFrame | None) -> DataFrame:
    """The rows (``a``, ``bucket``, ``reach``) of buckets with texts of two classes or more, with their ``class_id``.

    ``reach`` tells which texts of the bucket ``a`` may be linked to: 0 those of 1 and 2,
    1 those of 0 and 1, 2 those of 0. ``many`` marks buckets with many such pairs;
    ``shared`` tells how often other texts are in a bucket with ``a``. Without ``classes``
    every text is a class of its own.
    """
    known = rows.withColumn("class_id", F.col("a"))
    if classes is not None:
        known = rows.join(classes, F.col("a") == F.col("id"), "left").select("a", "bucket", "reach", F.coalesce("class_id", "a").alias("class_id"))
    counts = [F.count_if(F.col("reach") == k).alias(f"n{k}") for k in range(3)]
    sizes = known.groupBy("bucket").agg(F.count("*").alias("n"), *counts, F.min("class_id").alias("least"), F.max("class_id").alias("most"))
    sizes = sizes.where("least != most").withColumn("n_pairs", F.expr("n0 * (n1 + n2) + n1 * (n1 - 1) / 2")).where("n_pairs > 0")
    sizes = stored(sizes.select("bucket", "n", (F.col("n_pairs") > PAIRS_PER_TEXT * F.col("n")).alias("many")), "bucket-sizes")
    members = stored(known.join(sizes, "bucket"), "bucket-members")
    shared = stored(members.groupBy("a").agg(F.sum("n").alias("shared")), "shared-sketches")
    return stored(members.join(shared, "a"), "buckets")


def _pairs_of(buckets: DataFrame) -> DataFrame:
    """All pairs (``a``, ``b``) of texts in one bucket that may be linked and are not in one class."""
    one, two = (buckets.select("bucket", *[F.col(c).alias(f"{c}_{side}") for c in ("a", "class_id", "reach")]) for side in ("one", "two"))
    pairs = one.join(two, "bucket").where("a_one < a_two and class_id_one != class_id_two and reach_one + reach_two between 1 and 2")
    return pairs.select(F.col("a_one").alias("a"), F.col("a_two").alias("b"), F.lit(False).alias("open_a"), F.lit(False).alias("open_b"))


def _led_pairs(buckets: DataFrame) -> DataFrame:
    """Pairs of a text and the leader of a bucket it is in; ``open_a`` or ``open_b`` marks the text that is led.

    Every text prefers the most central text that it meets in any bucket; a bucket's
    leader, in it or not, is the one that most of its texts prefer. So all copies of one
    original get that original, also where their buckets lack it.
    """
    central = buckets.groupBy("bucket").agg(F.max(F.struct("shared", -F.col("a"), "a")).alias("central"))
    preferred = buckets.join(central, "bucket").groupBy("a").agg(F.max("central")["a"].alias("leader"))
    votes = buckets.join(stored(preferred, "preferred-leaders"), "a").groupBy("bucket", "leader").agg(F.count("*").alias("votes"))
    leaders = stored(votes.groupBy("bucket").agg(F.max_by("leader", F.struct("votes", -F.col("leader"))).alias("leader")), "bucket-leaders")
    led = buckets.select("a", "bucket").join(leaders, "bucket").where("a != leader")
    return led.select(F.least("a", "leader").alias("a"), F.greatest("a", "leader").alias("b"), F.expr("a < leader").alias("open_a"), F.expr("a > leader").alias("open_b"))


def _compared(pairs: DataFrame, docs: DataFrame, least: float) -> DataFrame:
    """The pairs with their ``similarity`` (0 if too low) and, for open texts, what ``difference_keys`` tells of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text_a", 1_000_000):
            ids = [mix(batch.column(c).to_numpy().view(np.uint64)) for c in ("a", "b")]
            is_open = [batch.column(c).to_pylist() for c in ("open_a", "open_b")]
            sides = [labelled_shingles(texts_of(batch, c)) for c in ("text_a", "text_b")]
            found, close = np.zeros(batch.num_rows), np.zeros(batch.num_rows, bool)
            keys, first = ([None] * batch.num_rows, [None] * batch.num_rows), np.zeros((2, batch.num_rows), np.int64)
            for k in range(batch.num_rows):
                both = [value[at[k] : at[k + 1]] for value, at in sides]
                found[k] = aligned_similarity(*both, least)
                for side in (0, 1):
                    if is_open[side][k]:
                        own, first[side, k], close[k] = difference_keys(both[side], both[1 - side], least)
                        keys[side][k] = mix(own ^ ids[1 - side][k]).view(np.int64)
            keys = [pa.array(own, pa.list_(pa.int64())) for own in keys]
            columns = [batch.column("a"), batch.column("b"), pa.array(found), pa.array(close), *keys, pa.array(first[0]), pa.array(first[1])]
            yield pa.RecordBatch.from_arrays(columns, ["a", "b", "similarity", "close", "keys_a", "keys_b", "first_a", "first_b"])

    text = lambda side: docs.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}"))
    schema = "a long, b long, similarity double, close boolean, keys_a array<long>, keys_b array<long>, first_a long, first_b long"
    return pairs.join(text("a"), "a").join(text("b"), "b").mapInArrow(run, schema)


def _reordered(led: DataFrame) -> DataFrame:
    """Pairs of texts close to one leader of which one has the leader's shingles in another order, so is not linked to it."""
    close = led.where("close")
    moved = close.where("similarity = 0").select("leader", F.col("a").alias("other"))
    pairs = close.join(moved, "leader").where("a != other")
    return pairs.select(F.least("a", "other").alias("a"), F.greatest("a", "other").alias("b"), F.lit(False).alias("open_a"), F.lit(False).alias("open_b"))


def _links(texts: DataFrame, docs: DataFrame, least: float, levels: int) -> tuple[DataFrame, DataFrame]:
    """The links found among ``texts`` and the classes they form."""
    rows = texts.select("a", F.posexplode("sketches").alias("band", "sketch")).select("a", F.xxhash64("band", "sketch").alias("bucket"), F.lit(1).alias("reach"))
    links = classes = led = None
    for level in range(levels + 1):
        buckets = _shared_buckets(rows, classes)
        pairs = _pairs_of(buckets.where("not many")).unionByName(_led_pairs(buckets.where("many"))) if level < levels else _pairs_of(buckets)
        if led is not None:
            pairs = pairs.unionByName(_reordered(led))
        pairs = stored(pairs.groupBy("a", "b").agg(F.max("open_a").alias("open_a"), F.max("open_b").alias("open_b")), "candidates")
        if level == 0:  # later levels compare some of the same texts
            ids = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "candidate-ids")
            # Ids are broadcast while they are few enough, so that the other texts are not shuffled.
            docs = stored(docs.join(broadcast_checked(ids, BROADCAST_IDS), "doc_id", "left_semi"), "candidate-texts")
        compared = stored(_compared(pairs, docs, least), "compared")
        found = compared.where("similarity > 0").select("a", "b")
        links = found if links is None else stored(links.unionByName(found).distinct(), "links")
        classes = connected(links)
        if pairs.where("open_a or open_b").isEmpty():
            break
        sides = [
            compared.select(F.col(x).alias("a"), F.col(y).alias("leader"), "similarity", "close", F.col(f"keys_{x}").alias("keys"), F.col(f"first_{x}").alias("first"))
            for x, y in ("ab", "ba")
        ]
        led = sides[0].unionByName(sides[1]).where("keys is not null")
        rows = led.select("a", "close", "first", F.posexplode("keys").alias("place", "bucket"))
        rows = rows.select("a", "bucket", F.when(F.col("close"), 0).when(F.col("place") < F.col("first"), 1).otherwise(2).alias("reach"))
    return links, classes


def connected(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``id`` and ``class_id``, the smallest id that links lead to, for every id in ``links``.

    Each pass gives every id the smallest class among its neighbours and then the
    class of that class, so the number of passes grows with the logarithm of the
    longest chain.
    """
    both = stored(links.select(F.col(a).alias("id"), F.col(b).alias("other")).unionByName(links.select(F.col(b).alias("id"), F.col(a).alias("other"))), "links")
    classes = stored(both.groupBy("id").agg(F.least("id", F.min("other")).alias("class_id")), "classes")
    while True:
        of_other = classes.select(F.col("id").alias("other"), F.col("class_id").alias("other_class"))
        nearest = both.join(of_other, "other").groupBy("id").agg(F.min("other_class").alias("least"))
        nearest = stored(classes.join(nearest, "id").select("id", "class_id", F.least("class_id", "least").alias("least")), "classes")
        jump = nearest.select(F.col("id").alias("least"), F.col("least").alias("further"))
        moved = stored(nearest.join(jump, "least").select("id", F.least("least", "further").alias("class_id"), (F.col("class_id") != F.least("least", "further")).alias("moved")), "classes")
        classes = moved.select("id", "class_id")
        if moved.where("moved").isEmpty():
            return classes


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_similarity: float = MIN_SIMILARITY, levels: int = LEVELS) -> DataFrame:
    """``doc_id``, ``class_id`` and ``n_links`` for every row of ``docs``.

    Documents of one class are connected by links of at least ``min_similarity``;
    ``class_id`` is the smallest id of the class, and ``n_links`` counts the links
    found to different texts. Texts that differ only in case, white space or
    punctuation at the ends of words count as the same text. Null and empty texts and
    texts without words are in a class of their own each. Ids are expected to be
    unique; other columns are not read.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sketched = stored(_sketched(docs), "sketches")
    texts = stored(
        sketched.where("content is not null").groupBy("content").agg(F.min("doc_id").alias("a"), F.min_by("sketches", "doc_id").alias("sketches")), "texts"
    )
    links, classes = _links(texts, docs, min_similarity, levels)
    degree = links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count("*").alias("n_links"))
    of_text = stored(
        texts.select("content", F.col("a").alias("id")).join(classes, "id", "left").join(degree, "id", "left")
        .select(F.col("content").alias("of"), F.coalesce("class_id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")),
        "text-classes",
    )
    with_words = sketched.where("content is not null").join(of_text, F.col("content") == F.col("of")).select("doc_id", "class_id", "n_links")
    without = sketched.where("content is null").select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    return with_words.unionByName(without)
