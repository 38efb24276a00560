"""Packing tokenised documents into training sequences of one fixed length.

Harmonic packing: a piece of length L belongs to class j = capacity // L, and a
sequence of class j takes exactly j pieces. Documents are cut where their tail
would leave too much of its share empty. Each task packs its own documents, so
nothing is shuffled, and it holds at most one open sequence per class.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typoclock.llm.words import EDGE_CHARS, text_slices, texts_of

CAPACITY = 2048
END_OF_DOCUMENT = 1
MAX_WASTE = 20  # tokens of a sequence that may stay empty for an uncut tail
WORDS_AT_ONCE = 500
BATCH_BYTES = 8_000_000

_UP_TO_TAIL = f"(?s)^.*[^{re.escape(EDGE_CHARS)}]"

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def _stems_and_tails(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Each word up to its last letter or digit, and the punctuation straight after it.

    A tokenizer keeps symbols and combining marks together with the punctuation
    that follows them, so a word with one in that place stays whole.
    """
    words = pc.ascii_lower(words)
    ended = pc.not_equal(words, pc.utf8_rtrim(words, characters=EDGE_CHARS))
    whole = words.filter(ended)
    stems = pc.utf8_rtrim(whole, characters=EDGE_CHARS)
    # Some letters are a letter and a mark once normalised, and so is the lower case of \u0130.
    normal = pc.utf8_normalize(stems, "NFC")
    apart = pc.and_not(pc.match_substring_regex(normal, r"[\p{L}\p{N}]$"), pc.ends_with(normal, "\u0130"))
    tails = pc.if_else(apart, pc.replace_substring_regex(whole, _UP_TO_TAIL, ""), "")
    none = pa.repeat("", len(words))
    return pc.replace_with_mask(words, ended, pc.if_else(apart, stems, whole)), pc.replace_with_mask(none, ended, tails)


class WordTokenizer:
    """Token ids from a tokenizer that joins neither words nor a word's letters with the punctuation after it.

    For such a tokenizer a text's ids are the ids of its parts in order, so each
    distinct part of a batch is encoded once, which is several times faster than
    encoding running text. Parts made of letters alone are encoded many at a time:
    the last id of each word carries the vocabulary's end-of-word mark.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks already use all cores
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        suffix = self._tokenizer.model.end_of_word_suffix
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[[k for token, k in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self._joins = bool(suffix)

    def _encode_all(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in order, and how many each has."""
        ids = [np.array(coded.ids, np.uint32) for coded in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.concatenate([np.zeros(0, np.uint32), *ids]), np.array([len(i) for i in ids], np.int64)

    def _encode(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all parts in some order, and each part's start and length there."""
        normal = pc.utf8_lower(pc.utf8_normalize(parts, "NFC"))
        letters = pc.and_not(pc.match_substring_regex(normal, r"^\p{L}+$"), pc.match_substring(parts, "\u0130"))
        together = letters.to_numpy(zero_copy_only=False) & self._joins
        words, others = parts.filter(pa.array(together)).to_pylist(), parts.filter(pa.array(~together)).to_pylist()
        ids, _ = self._encode_all([" ".join(words[k : k + WORDS_AT_ONCE]) for k in range(0, len(words), WORDS_AT_ONCE)])
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        more, counts = self._encode_all(others)
        lengths = np.zeros(len(parts), np.int64)
        lengths[together], lengths[~together] = np.diff(ends, prepend=0), counts
        starts = np.zeros(len(parts), np.int64)
        starts[together], starts[~together] = ends - lengths[together], len(ids) + np.cumsum(counts) - counts
        return np.concatenate([ids, more]), starts, lengths

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All token ids in order, and each text's offsets into them."""
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        stems, tails = (part.dictionary_encode() for part in _stems_and_tails(words.dictionary))
        flat, starts, lengths = self._encode(pa.concat_arrays([stems.dictionary, tails.dictionary]))
        # Ids of every distinct word, stem and tail together, laid out one after the other.
        pair = np.stack([stems.indices.to_numpy(), tails.indices.to_numpy() + len(stems.dictionary)], axis=1).reshape(-1)
        flat, size = _gather(flat, starts[pair], lengths[pair])
        size = size.reshape(-1, 2).sum(axis=1)
        codes = words.indices.to_numpy()
        ids, n = _gather(flat, (np.cumsum(size) - size)[codes], size[codes])
        offsets = split.offsets.to_numpy().astype(np.int64)
        return ids, np.concatenate([[0], np.cumsum(n)])[offsets - offsets[0]]


def _gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``values`` given by their starts and lengths, one after the other; and the lengths."""
    at = np.repeat((starts - (np.cumsum(lengths) - lengths)).astype(np.int32), lengths)
    at += np.arange(len(at), dtype=np.int32)
    return values[at], lengths


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per Python worker."""
    return WordTokenizer(path)


def cuts(n: int, capacity: int = CAPACITY, max_waste: int = MAX_WASTE) -> list[tuple[int, int]]:
    """Cut ``n`` tokens into (length, class) pieces; a sequence takes as many pieces as their class says."""
    pieces = []
    while n > 0:
        if n >= capacity:
            length, kind = capacity, 1
        else:
            length, kind = n, capacity // n
            if capacity - kind * n > max_waste:
                kind += 1
                length = capacity // kind
        pieces.append((length, kind))
        n -= length
    return pieces


class Packer:
    """Fills sequences of one task and hands them out as they get full."""

    def __init__(self, capacity: int, max_waste: int, first_id: int):
        self.capacity, self.max_waste, self.next_id = capacity, max_waste, first_id
        self.open: dict[int, list[tuple]] = {}
        self.full: list[tuple] = []

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        start = 0
        for length, kind in cuts(len(ids), self.capacity, self.max_waste):
            waiting = self.open.setdefault(kind, [])
            waiting.append((doc_id, start, ids[start : start + length].tobytes(), len(ids)))
            start += length
            if len(waiting) == kind:
                self._close(self.open.pop(kind))

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, doc_tokens in pieces:
            self.full.append((doc_id, start, len(ids) // 4, ids, doc_tokens, self.next_id, offset))
            offset += len(ids) // 4
        self.next_id += 1

    def finish(self) -> None:
        """Join the pieces of all open sequences end to end, cut at the capacity."""
        row, room = [], self.capacity
        for kind in sorted(self.open):
            for doc_id, start, ids, doc_tokens in self.open[kind]:
                while ids:
                    part, ids = ids[: 4 * room], ids[4 * room :]
                    row.append((doc_id, start, part, doc_tokens))
                    start += len(part) // 4
                    room -= len(part) // 4
                    if not room:
                        self._close(row)
                        row, room = [], self.capacity
        if row:
            self._close(row)
        self.open = {}

    def take(self) -> pa.RecordBatch:
        rows, self.full = self.full, []
        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        columns = zip(*rows) if rows else [[] for _ in names]
        types = [pa.binary() if n == "ids" else pa.int64() for n in names]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def pack(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = CAPACITY,
    end_id: int = END_OF_DOCUMENT,
    max_waste: int = MAX_WASTE,
) -> DataFrame:
    """Pack all documents into sequences of ``capacity`` tokens; one row per piece of a document.

    A document is its text's ids followed by ``end_id``; a null or empty text is
    that id alone. ``start`` counts the document's ids before the piece,
    ``offset`` the sequence's; ``ids`` are little-endian 32-bit integers. Each id
    is in exactly one piece, and repeated rows are packed each on their own. Only
    the last sequence of a task can be less than about 99% full. An empty table
    gives no rows, and other columns of ``docs`` are not read.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(path)
        packer = Packer(capacity, max_waste, TaskContext.get().partitionId() << 32)
        for batch in text_slices(batches, "text", BATCH_BYTES):
            ids, offsets = tokenizer.encode(texts_of(batch, "text"))
            for k, doc_id in enumerate(batch.column("doc_id").to_pylist()):
                packer.add(doc_id, np.append(ids[offsets[k] : offsets[k + 1]], np.uint32(end_id)))
            yield packer.take()
        packer.finish()
        yield packer.take()

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(run, PIECES)
