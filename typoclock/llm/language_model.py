"""Cross-entropy difference: how much more a text looks like a target corpus than like the background.

Two bigram models share one table of counts, with an entry for every word and word
pair of the corpus. The table is stored in parts by hash, so it grows with the
corpus while no process holds more than one part. Texts are scored in blocks: a
block asks each part once for all its words and pairs, so a frequent pair costs no
more than a rare one. A document's score is the mean, over its words, of the
background model's log-probability less the target's.

Every document is scored by models without its own text: its words are taken off the
counts first. So documents score alike whether or not they helped to build a model, and
entries that the corpus has only once count as absent everywhere and need not be stored.
"""

from __future__ import annotations

import dataclasses
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typoclock.llm.tables import extended, stored
from typoclock.llm.words import mix, text_slices, texts_of, word_hashes

PART_BYTES = 32_000_000  # text per part of the table
MIN_PARTS = 64
BLOCK_BYTES = 8_000_000
SLICE_BYTES = 1_000_000  # text of a block whose words are spread out in memory at once
PAIR_WEIGHT = 0.5


def _entries(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words (odd), of each word with the one before it (even), and the documents' offsets."""
    words, offsets = word_hashes(texts)
    before = np.concatenate([np.zeros(1, np.uint64), words[:-1]]) if len(words) else words
    before[offsets[:-1][np.diff(offsets) > 0]] = 0
    pairs = mix(before * np.uint64(0x9E3779B97F4A7C15) + words)
    return words | np.uint64(1), pairs & ~np.uint64(1), offsets


def _distinct(found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> np.ndarray:
    """The distinct entries of several slices, sorted; no array holds all their occurrences."""

    def distinct(entries: np.ndarray) -> np.ndarray:
        # np.unique hashes where no places are asked for, which takes several times as long.
        entries.sort()
        return entries[np.diff(entries, prepend=~entries[:1]) != 0]

    return distinct(np.concatenate([np.zeros(0, np.uint64), *(distinct(np.concatenate([word, pair])) for word, pair, _ in found)]))


def _packed(values: np.ndarray) -> bytes:
    """64-bit values with their first bytes together, then their second and so on, which compresses well."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(packed: bytes, dtype: type = np.int64) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view(dtype).ravel()


def _entries_of(packed: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(packed, np.uint64), dtype=np.uint64)


def _joined(column: pa.ChunkedArray, unpack: Callable[[bytes], np.ndarray] = _unpacked) -> np.ndarray:
    """The values of all rows in order."""
    return np.concatenate([unpack(b""), *map(unpack, column.to_pylist())])


def _by_part(bits: int, entries: np.ndarray, *counts: np.ndarray) -> list[pa.Array]:
    """The part numbers of sorted entries, and one packed value per part of the entries' steps and of each count.

    The first ``bits`` of an entry name its part.
    """
    part = (entries >> np.uint64(64 - bits)).astype(np.int64)
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    cut = list(zip(starts, np.append(starts[1:], len(part))))
    steps = [_packed(np.diff(entries[a:b], prepend=np.uint64(0))) for a, b in cut]
    return [pa.array(part[starts]), pa.array(steps, pa.binary()), *(pa.array([_packed(x[a:b]) for a, b in cut], pa.binary()) for x in counts)]


@dataclasses.dataclass
class LanguageModels:
    """Counts of every word and word pair in the target texts and in all texts, and their sums over the words."""

    counts: DataFrame
    target_words: int
    all_words: int
    distinct_words: int
    part_bits: int


def _own_counts(word: np.ndarray, pair: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How often each word, and each pair, of a text occurs in the same text."""
    owner = np.repeat(np.arange(len(offsets) - 1, dtype=np.int64) << 32, np.diff(offsets))
    own = [np.unique(owner | places, return_inverse=True, return_counts=True)[1:] for places in (word, pair)]
    return np.stack([n[at] for at, n in own])


def _loss(counts: np.ndarray, offsets: np.ndarray, total: np.ndarray, distinct: int) -> np.ndarray:
    """Cross-entropy of each text under one model; zero for a text without words.

    ``counts`` has the counts of every word, and of every word with the one before it,
    in the order of the texts; ``total`` has the model's number of words for each text.
    """
    n = np.diff(offsets)
    out, full = np.zeros(len(n)), np.flatnonzero(n)
    if len(full):
        single = (counts[0] + 0.01) / np.repeat(total + 0.01 * (distinct + 1), n)
        # Words without one before them leave all weight to the single word.
        seen = np.concatenate([[0], counts[0][:-1]])
        seen[offsets[full]] = 0
        joint = np.minimum(counts[1] / np.maximum(seen, 1), 1)
        weight = PAIR_WEIGHT * seen / (seen + 5)
        out[full] = np.add.reduceat(-np.log(weight * joint + (1 - weight) * single), offsets[full]) / n[full]
    return out


def entry_counts(docs: DataFrame, text_col: str, target_col: str, part_bits: int) -> DataFrame:
    """Occurrences of words and word pairs in the target texts and in all texts, one row per part of the table.

    What all texts together have only once is counted in the sums, but has no entry.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", BLOCK_BYTES):
            word, pair, offsets = _entries(texts_of(batch, "text"))
            target = np.repeat(batch.column("target").to_numpy(zero_copy_only=False).astype(bool), np.diff(offsets))
            entries, of_all = np.unique(np.concatenate([word, pair]), return_counts=True)
            of_target = np.zeros(len(entries), np.int64)
            found, n = np.unique(np.concatenate([word[target], pair[target]]), return_counts=True)
            of_target[np.searchsorted(entries, found)] = n
            yield pa.RecordBatch.from_arrays(_by_part(part_bits, entries, of_target, of_all), ["part", "entries", "target", "background"])

    def merge(rows: pa.Table) -> pa.Table:
        entries = _joined(rows["entries"], _entries_of)
        order = np.argsort(entries, kind="stable")
        entries = entries[order]
        starts = np.flatnonzero(np.concatenate([[True], entries[1:] != entries[:-1]]))
        entries = entries[starts]
        target, background = (np.add.reduceat(_joined(rows[c])[order], starts) for c in ("target", "background"))
        word = entries % np.uint64(2) == 1
        sums = [pa.array([int(x)]) for x in (target[word].sum(), background[word].sum(), word.sum())]
        kept = background > 1
        columns = _by_part(part_bits, entries[kept], target[kept], background[kept])
        if not kept.any():
            columns = [rows["part"][:1], *[pa.array([b""], pa.binary())] * 3]
        return pa.Table.from_arrays([*columns, *sums], ["part", "entries", "target", "background", "target_words", "all_words", "distinct_words"])

    rows = docs.select(F.col(text_col).alias("text"), F.coalesce(F.col(target_col), F.lit(False)).alias("target"))
    columns = "part long, entries binary, target binary, background binary"
    return rows.mapInArrow(count, columns).groupBy("part").applyInArrow(merge, f"{columns}, target_words long, all_words long, distinct_words long")


def fit_models(docs: DataFrame, text_col: str = "text", target_col: str = "is_target") -> LanguageModels:
    """Count words and word pairs of all ``docs``; rows with a true ``target_col`` form the target corpus.

    The counts are stored; only their sums reach this process. Without target texts
    both models are the background's.
    """
    part_bits = math.ceil(math.log2(max(MIN_PARTS, _text_bytes(docs, text_col) / PART_BYTES)))
    counts = stored(entry_counts(docs, text_col, target_col, part_bits), "word-counts")
    sums = counts.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("target_words", "all_words", "distinct_words"))).first()
    return LanguageModels(counts.select("part", "entries", "target", "background"), *sums, part_bits)


def _text_bytes(docs: DataFrame, text_col: str) -> int:
    return docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0


def score_documents(docs: DataFrame, models: LanguageModels, text_col: str = "text", target_col: str | None = None) -> DataFrame:
    """Add ``target_loss``, ``background_loss``, ``loss_difference`` (lower: more like the target) and ``n_words``.

    ``target_col`` says of documents that the models were built from whether they were
    among the target texts; each of them is scored as if it had not been there. It is null
    for other documents, and missing if there are no such documents.

    Losses are in nats per word over the whole text. A null or empty text has no
    words and zero losses. Columns with the added names are replaced. The background
    counts are scaled to the target's number of words, so that both models are
    smoothed alike. Words and pairs that the models' texts have only once count as unseen.
    """
    added = {"target_loss": "double", "background_loss": "double", "loss_difference": "double", "n_words": "long"}
    docs = docs.drop(*added)
    schema = extended(docs.schema, **added)
    hashed = [F.col(f"`{f.name}`") for f in docs.schema if "map<" not in f.dataType.simpleString()]
    blocks = docs.withColumn("_block", F.pmod(F.xxhash64(*hashed), F.lit(_text_bytes(docs, text_col) // BLOCK_BYTES + 1)))
    target_words, all_words, distinct, part_bits = models.target_words, models.all_words, models.distinct_words, models.part_bits

    def ask(rows: pa.Table) -> pa.Table:
        part, entries = _by_part(part_bits, _distinct([_entries(texts_of(b, text_col)) for b in text_slices(rows.to_batches(), text_col, SLICE_BYTES)]))
        return pa.Table.from_arrays([pa.repeat(rows["_block"][0], len(part)), part, entries], ["block", "part", "entries"])

    def answer(asked: pa.Table, known: pa.Table) -> pa.Table:
        entries = np.append(_joined(known["entries"], _entries_of), np.uint64(0))
        counts = [np.append(_joined(known[c]), 0) for c in ("target", "background")]
        found: list[list[bytes]] = [[], []]
        for row in asked["entries"].to_pylist():
            wanted = _entries_of(row)
            at = np.searchsorted(entries[:-1], wanted)
            at[entries[at] != wanted] = len(entries) - 1
            for k in (0, 1):
                found[k].append(_packed(counts[k][at]))
        return pa.Table.from_arrays([asked["block"], asked["part"], *(pa.array(x, pa.binary()) for x in found)], ["block", "part", "target", "background"])

    def score_batch(batch: pa.RecordBatch, word: np.ndarray, pair: np.ndarray, offsets: np.ndarray, counts: list[np.ndarray]) -> list[np.ndarray]:
        n = np.diff(offsets)
        known = batch.column(target_col).to_pylist() if target_col else [None] * len(n)
        own, places = _own_counts(word, pair, offsets), np.stack([word, pair])
        losses, size = [], None
        for seen, total, took_part in zip(counts, (target_words, all_words), ([k is True for k in known], [k is not None for k in known])):
            took_part = np.array(took_part, bool)
            left = np.maximum(seen[places] - own * np.repeat(took_part, n), 0)
            total = np.maximum(total - n * took_part, 0)
            size = total if size is None else size  # of the target corpus, which the background is scaled to
            scale = np.where(size > 0, size / np.maximum(total, 1), 1)
            losses.append(_loss(left * np.repeat(scale, n), offsets, np.where(size > 0, size, total), distinct))
        target, background = losses if target_words else (losses[1], losses[1])
        return [target, background, target - background, n]

    def score(rows: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("part")
        counts = [_joined(answers[c]) for c in ("target", "background")]
        batches = list(text_slices(rows.drop_columns("_block").to_batches(), text_col, SLICE_BYTES))
        found = [_entries(texts_of(b, text_col)) for b in batches]
        # The answers are in the order of the distinct entries.
        distinct_entries, out = _distinct(found), []
        for batch, (word, pair, offsets) in zip(batches, found):
            entries, at = np.unique(np.concatenate([word, pair]), return_inverse=True)
            places = np.searchsorted(distinct_entries, entries)[at]
            columns = score_batch(batch, places[: len(word)], places[len(word) :], offsets, counts)
            out.append(pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, columns)], [*batch.schema.names, *added]))
        return pa.Table.from_batches(out)

    # Both uses of the blocks read the same columns, so the texts are shuffled once.
    asked = blocks.groupBy("_block").applyInArrow(ask, "block long, part long, entries binary")
    answers = asked.groupBy("part").cogroup(models.counts.groupBy("part")).applyInArrow(answer, "block long, part long, target binary, background binary")
    return blocks.groupBy("_block").cogroup(answers.groupBy("block")).applyInArrow(score, schema)
