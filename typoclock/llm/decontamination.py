"""Finding benchmark passages in documents, also when their parts were reordered.

Greedy string tiling: runs of words that a document shares with a benchmark item
are marked longest first, without overlap, until none of the minimum length is
left. The share of the item's words under tiles is its coverage. Documents are only
compared with items they share a seed with, a run of the minimum length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typoclock.llm.words import mix, powers, shingles, text_slices, texts_of, word_hashes

MIN_TILE = 5
MIN_COVERAGE = 0.5
BLOCK_BYTES = 16_000_000  # benchmark text that one pass over the documents compares with

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


class _Runs:
    """Karp-Rabin hashes of the runs of unmarked words of a text, for any run length."""

    def __init__(self, words: np.ndarray):
        self.free = np.ones(len(words), bool)
        terms = mix(words.copy()) * powers(_BASE, len(words))[:-1]
        self.prefix = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])
        self.shift = powers(_INVERSE, len(words))

    def hashes(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        marked = np.concatenate([[0], np.cumsum(~self.free)])
        starts = np.flatnonzero(marked[size:] == marked[: len(marked) - size])
        return (self.prefix[starts + size] - self.prefix[starts]) * self.shift[starts], starts

    def mark(self, start: int, size: int) -> None:
        self.free[start : start + size] = False


def tile(doc: np.ndarray, item: np.ndarray, min_tile: int = MIN_TILE) -> list[tuple[int, int, int]]:
    """Tiles (start in ``doc``, start in ``item``, length), the longest first; ties go to the first in the item."""
    a, b, tiles = _Runs(doc), _Runs(item), []
    longest = min(len(doc), len(item))
    while longest >= min_tile:
        low, high = min_tile - 1, longest  # bisect for the greatest length with a common run
        while low < high:
            size = (low + high + 1) // 2
            if np.isin(b.hashes(size)[0], a.hashes(size)[0]).any():
                low = size
            else:
                high = size - 1
        if low < min_tile:
            break
        (in_doc, doc_starts), (in_item, item_starts) = a.hashes(low), b.hashes(low)
        for k in np.flatnonzero(np.isin(in_item, in_doc)):
            start = next((s for s in doc_starts[in_doc == in_item[k]] if a.free[s : s + low].all()), None)
            if start is not None and b.free[item_starts[k] : item_starts[k] + low].all():
                a.mark(start, low)
                b.mark(item_starts[k], low)
                tiles.append((int(start), int(item_starts[k]), int(low)))
        longest = low - 1
    return tiles


class Benchmark:
    """One block of benchmark items as word hashes, with an index of their seeds."""

    def __init__(self, ids: list[int], texts: pa.Array, min_tile: int):
        self.ids, self.min_tile = ids, min_tile
        self.words, self.offsets = word_hashes(texts)
        seeds, at = shingles(self.words, self.offsets, min_tile)
        owner = np.repeat(np.arange(len(ids)), np.diff(at))
        long_enough = np.diff(self.offsets)[owner] >= min_tile
        pairs = np.unique(np.stack([seeds[long_enough], owner[long_enough].astype(np.uint64)]), axis=1)
        self.seeds, self.owners = pairs[0], pairs[1].astype(np.int64)

    def item(self, k: int) -> np.ndarray:
        return self.words[self.offsets[k] : self.offsets[k + 1]]

    def covered(self, texts: pa.Array) -> Iterator[tuple[int, int, int, int, int]]:
        """(text number, item id, covered words, tiles, words of the item) for all pairs that share a seed."""
        words, offsets = word_hashes(texts)
        seeds, seed_offsets = shingles(words, offsets, self.min_tile)
        first = np.searchsorted(self.seeds, seeds)
        hits = np.flatnonzero(self.seeds[np.minimum(first, len(self.seeds) - 1)] == seeds) if len(self.seeds) else []
        if not len(hits):
            return
        count = np.searchsorted(self.seeds, seeds[hits], side="right") - first[hits]
        at = np.repeat(hits, count)
        item = self.owners[np.repeat(first[hits] - (np.cumsum(count) - count), count) + np.arange(count.sum())]
        doc = np.searchsorted(seed_offsets, at, side="right") - 1
        order = np.lexsort((at, item, doc))
        doc, item, at = doc[order], item[order], at[order]
        groups = np.flatnonzero(np.diff(doc * len(self.ids) + item, prepend=-1))
        for a, b in zip(groups, [*groups[1:], len(at)]):
            d, it = doc[a], item[a]
            # Tiles consist of seeds, so words without a seed of this item need no comparison.
            near = np.zeros(offsets[d + 1] - offsets[d], bool)
            for k in range(self.min_tile):
                near[np.minimum(at[a:b] - seed_offsets[d] + k, len(near) - 1)] = True
            keep = np.flatnonzero(near)
            gap = np.flatnonzero(np.diff(keep) > 1) + 1
            text = np.insert(words[offsets[d] : offsets[d + 1]][keep], gap, np.arange(1, len(gap) + 1, dtype=np.uint64))
            tiles = tile(text, self.item(it), self.min_tile)
            yield int(d), self.ids[it], sum(t[2] for t in tiles), len(tiles), len(self.item(it))


def benchmark_blocks(benchmark: DataFrame, id_col: str, text_col: str, min_tile: int, block_bytes: int) -> Iterator[Benchmark]:
    """The benchmark in blocks of bounded size, read one after the other."""
    rows, size = [], 0
    for row in benchmark.where(F.col(id_col).isNotNull()).select(id_col, text_col).toLocalIterator():
        rows.append((row[0], row[1] or ""))
        size += len(rows[-1][1])
        if size >= block_bytes:
            yield Benchmark([r[0] for r in rows], pa.array([r[1] for r in rows], pa.string()), min_tile)
            rows, size = [], 0
    if rows:
        yield Benchmark([r[0] for r in rows], pa.array([r[1] for r in rows], pa.string()), min_tile)


def contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    min_tile: int = MIN_TILE,
    min_coverage: float = MIN_COVERAGE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Pairs of a document and a benchmark item it covers by at least ``min_coverage``.

    Words are compared in lower case and without punctuation at their ends.
    Columns: ``doc_id``, ``item_id``, ``coverage``, ``covered_words``, ``tiles``. Items with fewer
    than ``min_tile`` words, and null or empty texts on either side, match
    nothing. Repeated rows give repeated pairs; other columns are not read. The
    benchmark is compared in blocks of ``block_bytes``, each in one pass over the
    documents, so its size is not limited by memory.
    """
    schema = "doc_id long, item_id long, coverage double, covered_words int, tiles int"
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    found = docs.sparkSession.createDataFrame([], schema)
    for block in benchmark_blocks(benchmark, item_id_col, item_text_col, min_tile, block_bytes):

        def run(batches: Iterator[pa.RecordBatch], block: Benchmark = block) -> Iterator[pa.RecordBatch]:
            names = ["doc_id", "item_id", "coverage", "covered_words", "tiles"]
            types = [pa.int64(), pa.int64(), pa.float64(), pa.int32(), pa.int32()]
            for batch in text_slices(batches, "text"):
                ids = batch.column("doc_id")
                out = [
                    (ids[d].as_py(), item, covered / words, covered, tiles)
                    for d, item, covered, tiles, words in block.covered(texts_of(batch, "text"))
                    if covered >= min_coverage * words
                ]
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

        found = found.unionByName(rows.mapInArrow(run, schema))
    return found
