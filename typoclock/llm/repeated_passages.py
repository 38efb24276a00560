"""Removing every passage of a minimum length that occurs more than once in the corpus.

Equal passages have the same smallest k-byte hash at the same place. That hash, the
anchor, cuts a document into segments of passages with one anchor, and equal passages
meet under it. Segments with the same bytes are repeated as a whole and need
no comparison. Where segments with one anchor differ, intervals of their sorted suffixes
are extended byte by byte, which gives the common prefixes by increasing length up to
the minimum. A very frequent anchor's segments are compared in chunks first, and then
one copy of every passage between the chunks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typoclock.llm.tables import stored
from typoclock.llm.words import mix, powers, text_slices, texts_of

MIN_BYTES = 200
ANCHOR_BYTES = 40
SLICE_BYTES = 1_000_000
TASK_BYTES = 4_000_000  # of segments whose suffixes one task sorts
HOT_SEGMENTS = 2_000  # different segments under one anchor that are compared at once; more are split into chunks

_BASE = 0x9E3779B97F4A7C15
_BITMAP_BITS = 32_768
_BITMAPS = 4_096  # a filter of 16 MB, whatever the corpus


class RollingHash:
    """Hashes of any range of bytes in constant time."""

    def __init__(self, data: np.ndarray, base: int = _BASE):
        self.prefix = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(base, len(data))[:-1], dtype=np.uint64)])
        self.shift = powers(pow(base, -1, 2**64), len(data))

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.prefix[end] - self.prefix[start]) * self.shift[start])


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts and each text's offsets into them."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours."""
    blocks = np.full(-(-len(values) // width) * width, np.uint64(2**64 - 1))
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    before = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    n = len(values) - width + 1
    return np.minimum(after[:n], before[width - 1 : width - 1 + n])


def segments(data: np.ndarray, offsets: np.ndarray, size: int = MIN_BYTES, anchor: int = ANCHOR_BYTES) -> tuple[np.ndarray, ...]:
    """(document, first passage start, passages, anchor hash, segment hash) of every segment."""
    ends = np.repeat(offsets[1:], np.diff(offsets))
    starts = np.flatnonzero(np.arange(len(data)) + size <= ends)
    if not len(starts):
        return tuple(np.zeros(0, np.int64) for _ in range(3)) + tuple(np.zeros(0, np.uint64) for _ in range(2))
    rolling = RollingHash(data)
    at = np.arange(len(data) - anchor + 1)
    grams = rolling(at, at + anchor)
    bits = np.uint64(int(len(data)).bit_length())
    ranked = (grams >> bits << bits) | at.astype(np.uint64)  # the place decides between equal hashes
    chosen = (_sliding_min(ranked, size - anchor + 1)[starts] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    first = np.flatnonzero(np.diff(chosen, prepend=-1))
    count = np.diff(np.append(first, len(starts)))
    start, place = starts[first], chosen[first]
    digest = mix(rolling(start, start + count - 1 + size) + (place - start).astype(np.uint64) * np.uint64(1_000_003) + count.astype(np.uint64))
    doc = np.searchsorted(offsets, start, side="right") - 1
    return doc, start - offsets[doc], count, grams[place], digest


def _sorted_suffixes(text: np.ndarray, left: np.ndarray, known: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffixes in order, each one's rank, and where the first ``known`` bytes (7 at most) change in that order.

    ``text`` holds 0 after each of its parts; an earlier part's end comes first. Ranks
    by a prefix give ranks by one twice as long, until no two are equal.
    """
    padded = np.append(text, np.zeros(known, text.dtype))
    key = np.zeros(len(text), np.uint64)
    for k in range(known):
        key = key << np.uint64(9) | np.where(left > k, padded[k : k + len(text)], 0).astype(np.uint64)
    order = np.argsort(key).astype(np.int32)
    key = key[order]
    edge = np.concatenate([[True], (key[1:] != key[:-1]) | (left[order[1:]] < known), [True]])
    rank = np.empty(len(text), np.int32)
    slots = np.arange(len(text), dtype=np.int32)
    while len(slots):
        new = np.concatenate([[True], key[1:] != key[:-1], [True]])
        first = np.flatnonzero(new)
        rank[order[slots]] = np.repeat(slots[first[:-1]], np.diff(first))
        slots = slots[~(new[:-1] & new[1:])]
        at = order[slots]
        inside = left[at] >= known
        then = np.where(inside, rank[np.where(inside, at + known, 0)], at)
        key = rank[at].astype(np.uint64) << np.uint64(32) | then.astype(np.uint64)
        sort = np.argsort(key)
        order[slots], key = at[sort], key[sort]
        known *= 2
    return order, rank, edge


def repeated_starts(data: np.ndarray, offsets: np.ndarray, size: int = MIN_BYTES) -> np.ndarray:
    """Positions whose next ``size`` bytes, inside one text, also start at another position.

    An interval of the sorted suffixes holds those that start with one string. All
    intervals of one length are extended by the byte before them (its place in the
    Burrows-Wheeler transform leads to the longer string's interval). An end that no
    shorter string had tells how much the suffixes on its two sides have in common, and
    only such intervals are extended further. Ends still unknown at the minimum length
    lie between repeated passages.
    """
    lengths = np.diff(offsets)
    parts = len(lengths)
    part = np.repeat(np.arange(parts, dtype=np.int32), lengths)
    text = np.zeros(len(data) + parts, np.int16)
    text[np.arange(len(data)) + part] = data.astype(np.int16) + 1
    ends = offsets[1:] + np.arange(parts)
    left = (np.repeat(ends, lengths + 1) - np.arange(len(text))).astype(np.int32)
    length = min(7, size)
    order, rank, edge = _sorted_suffixes(text, left, length)
    extends = text[order - 1] > 0  # the last byte of ``text`` is an end, so the first suffix is not extended
    longer = rank[order - 1]
    known = edge.copy()
    bounds = np.flatnonzero(edge).astype(np.int32)
    start, end = bounds[:-1], bounds[1:]
    label, labels = np.zeros(len(text) + 1, np.int32), 0
    for _ in range(size - length):
        width = end - start
        before = np.cumsum(width) - width
        at = np.repeat(start - before, width) + np.arange(width.sum())
        use = extends[at]
        to = longer[at[use]]
        of = np.repeat(np.arange(labels + 1, labels + 1 + len(start), dtype=np.int32), width)[use]
        labels += len(start)
        label[to] = of
        start = np.sort(to[(label[to - 1] != of) | edge[to]])
        end = np.sort(to[(label[to + 1] != of) | edge[to + 1]]) + 1
        new = ~known[end]
        start, end = start[new], end[new]
        if not len(start):
            break
        known[end] = True
    at = np.sort(order[~(known[:-1] & known[1:])]).astype(np.int64)
    return at - np.searchsorted(ends, at)


def _runs(doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring starts of a document as (document, first start, number)."""
    first = np.flatnonzero(np.concatenate([[True], (np.diff(doc) != 0) | (np.diff(start) != 1)])) if len(doc) else np.zeros(0, np.int64)
    return doc[first], start[first], np.diff(np.append(first, len(doc)))


def _batch(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()], list(columns))


def _segment_table(docs: DataFrame, size: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SLICE_BYTES):
            doc, start, count, anchor, digest = segments(*_bytes_of(texts_of(batch, "text")), size)
            yield _batch(doc_id=batch.column("doc_id").take(pa.array(doc)), start=start.astype(np.int32), passages=count.astype(np.int32), anchor=anchor.view(np.int64), digest=digest.view(np.int64))

    return docs.mapInArrow(run, "doc_id long, start int, passages int, anchor long, digest long")


def _differing(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """Bytes of the ``wanted`` segments, with their ``anchor`` and ``chunk`` (null unless the anchor is hot)."""
    lists = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("start", "passages", "anchor", "chunk")).alias("parts"))
    rows = _probably_in(docs, lists).where("_listed").drop("_listed").join(lists, "doc_id")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SLICE_BYTES):
            out = []
            for doc_id, text, parts in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "parts"))):
                data = text.encode()
                out += [(doc_id, p["start"], p["anchor"], p["chunk"], data[p["start"] : p["start"] + p["passages"] - 1 + size]) for p in parts]
            if out:
                yield _batch(**{n: pa.array(c, t) for n, c, t in zip(("doc_id", "start", "anchor", "chunk", "bytes"), zip(*out), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))})

    return stored(rows.mapInArrow(cut, "doc_id long, start int, anchor long, chunk long, bytes binary"), "segments")


def _between_chunks(cuts: DataFrame, size: int) -> DataFrame:
    """Repeated passages among segments of hot anchors, as runs of starts.

    A passage that occurs twice in a task is settled there. Of every passage a task
    has, one copy is counted with those of the other tasks, under two hashes; only
    passages that a task has once can still turn out to be repeated.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "bytes", TASK_BYTES):
            data, offsets = _bytes_of(batch.column("bytes"))
            at = np.flatnonzero(np.arange(len(data)) + size <= np.repeat(offsets[1:], np.diff(offsets)))
            part = np.searchsorted(offsets, at, side="right") - 1
            place = (batch.column("start").to_numpy()[part] + at - offsets[part]).astype(np.int32)
            x, y = (RollingHash(data, base)(at, at + size) for base in (_BASE, 0xD1342543DE82EF95))
            order = np.lexsort((y, x))
            new = np.concatenate([[True], (np.diff(x[order]) != 0) | (np.diff(y[order]) != 0), [True]])
            alone = np.zeros(len(at), bool)
            alone[order] = new[:-1] & new[1:]
            one = order[new[:-1]]
            ids = batch.column("doc_id")
            yield _batch(x=x[one].view(np.int64), y=y[one].view(np.int64), doc_id=ids.take(pa.array(part[one])), start=place[one], passages=alone[one].astype(np.int32))
            again = np.flatnonzero(~alone)
            of, start, count = _runs(part[again], place[again])
            none = pa.nulls(len(of), pa.int64())
            yield _batch(x=none, y=none, doc_id=ids.take(pa.array(of)), start=start, passages=count.astype(np.int32))

    total = cuts.agg(F.sum(F.length("bytes"))).first()[0] or 0
    chunks = cuts.repartition(int(total // TASK_BYTES) + 1, "anchor", "chunk").select("doc_id", "start", "bytes")
    found = stored(chunks.mapInArrow(run, "x long, y long, doc_id long, start int, passages int"), "passages")
    copies = found.where("x is not null")
    twice = copies.groupBy("x", "y").agg(F.count("*").alias("n"), F.max("passages").alias("open")).where("n > 1 and open = 1").select("x", "y")
    single = copies.where("passages = 1").join(stored(twice, "repeated-passages"), ["x", "y"])
    return found.where("x is null").unionByName(single).select("doc_id", "start", "passages")


def _probably_in(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Add ``_listed``: false only if the row's ``doc_id`` is not in ``ids``. The filter has a fixed size."""
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(_BITMAPS * _BITMAP_BITS))
    bitmap, bit = F.floor(slot / _BITMAP_BITS), slot % _BITMAP_BITS
    bits = stored(ids.groupBy(bitmap.alias("_bitmap")).agg(F.bitmap_construct_agg(bit).alias("_bits")), "document-filter")
    byte = F.conv(F.hex(F.substring("_bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = byte.bitwiseAND(F.element_at(F.array(*[F.lit(1 << k) for k in range(8)]), (bit % 8).cast("int") + 1)) != 0
    return docs.join(F.broadcast(bits), bitmap == F.col("_bitmap"), "left").withColumn("_listed", F.coalesce(is_set, F.lit(False))).drop("_bitmap", "_bits")


def _equal_suffixes(cuts: DataFrame, size: int) -> DataFrame:
    """Repeated passages among segments that share an anchor, as runs of starts."""
    total = cuts.agg(F.sum(F.length("bytes"))).first()[0] or 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches([b for b in batches if b.num_rows])
        if not table.num_rows:
            return
        batch = table.combine_chunks().to_batches()[0]
        data, offsets = _bytes_of(batch.column("bytes"))
        at = repeated_starts(data, offsets, size)
        part = np.searchsorted(offsets, at, side="right") - 1
        doc, start, count = _runs(part, batch.column("start").to_numpy()[part] + at - offsets[part])
        yield _batch(doc_id=batch.column("doc_id").take(pa.array(doc)), start=start.astype(np.int32), passages=count.astype(np.int32))

    parts = int(total // TASK_BYTES) + 1
    schema = "doc_id long, start int, passages int"
    return cuts.select("doc_id", "start", "anchor", "bytes").repartition(parts, "anchor").select("doc_id", "start", "bytes").mapInArrow(_guarded(run), schema)


def _guarded(run):
    """Let a partition without batches give no rows."""

    def wrapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((b for b in batches if b.num_rows), None)
        if first is not None:
            yield from run([first, *batches])

    return wrapped


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = MIN_BYTES, hot_segments: int = HOT_SEGMENTS
) -> DataFrame:
    """Every document without the bytes that a repeated passage of ``size`` bytes covers.

    Columns: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs) and ``kept``, the remaining bytes. Texts are judged as UTF-8 and whole;
    passages never cross documents, but may repeat inside one, also overlapping.
    Null counts as empty; texts below ``size`` bytes stay as they are. Ids are
    expected to be unique; other columns are not read.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    found = stored(_segment_table(docs, size), "anchors")
    kinds = found.groupBy("anchor", "digest").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "start")).alias("first"))
    kinds = stored(kinds, "segment-kinds")
    anchors = stored(kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.sum("n").alias("total")).where("total > 1"), "repeated-anchors")
    chunk = F.when(F.col("kinds") > hot_segments, F.pmod("digest", F.ceil(F.col("kinds") / hot_segments)))
    kinds = stored(kinds.join(anchors, "anchor").select("anchor", "digest", "n", "first", "kinds", chunk.alias("chunk")), "repeated-kinds")
    whole = found.join(kinds.where("n > 1").select("anchor", "digest"), ["anchor", "digest"]).select("doc_id", "start", "passages")
    first = found.join(
        kinds.where("kinds > 1").select("anchor", "digest", "chunk", F.col("first.doc_id").alias("doc_id"), F.col("first.start").alias("start")),
        ["anchor", "digest", "doc_id", "start"],
    )
    cuts = _differing(docs, stored(first, "first-segments"), size)
    runs = whole.unionByName(_equal_suffixes(cuts.where("chunk is null"), size)).unionByName(_between_chunks(cuts.where("chunk is not null"), size))
    lists = stored(runs.groupBy("doc_id").agg(F.collect_list(F.struct("start", "passages")).alias("runs")), "repeated-runs")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SLICE_BYTES):
            out = []
            for doc_id, text, parts in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "runs"))):
                data = text.encode()
                edge = np.zeros(len(data) + 1, np.int64)
                for p in parts or ():
                    edge[p["start"]] += 1
                    edge[p["start"] + p["passages"] - 1 + size] -= 1
                gone = np.cumsum(edge[:-1]) > 0
                kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
                out.append((doc_id, len(data), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()), kept))
            yield _batch(**{n: pa.array(c, pa.binary() if n == "kept" else pa.int64()) for n, c in zip(("doc_id", "n_bytes", "n_removed", "n_spans", "kept"), zip(*out))})

    rows = _probably_in(docs, lists)
    listed = rows.where("_listed").drop("_listed").join(lists, "doc_id", "left").mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    zero = F.lit(0).cast("long")
    others = rows.where("not _listed").select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), zero.alias("n_removed"), zero.alias("n_spans"), F.col("text").cast("binary").alias("kept"))
    return listed.unionByName(others)
