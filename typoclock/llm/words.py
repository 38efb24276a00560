"""Word-level arrays of text batches, shared by the operators that read words.

Every function works on a whole Arrow batch at once: words are split by Arrow,
each distinct word is cleaned and hashed once, and the rest is numpy on flat
arrays with one offset per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

EDGE_CHARS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡¿«»“”‘’…–—"


def text_slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each slice holds about ``max_bytes`` of text (one document at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = (np.cumsum(sizes, dtype=np.int64) - sizes) // max_bytes
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        for a, b in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(a, b - a)


def texts_of(batch: pa.RecordBatch, column: str) -> pa.Array:
    """The text column with nulls as empty texts."""
    return pc.fill_null(batch.column(column).cast(pa.string()), "")


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to ``n``, modulo 2**64."""
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def hash_words(words: pa.Array) -> np.ndarray:
    return pd.util.hash_array(words.to_numpy(zero_copy_only=False).astype(object), categorize=False)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, lower-cased and without punctuation at their ends, and the documents' offsets.

    Words that are only punctuation are left out.
    """
    split = pc.utf8_split_whitespace(texts)
    coded = split.flatten().dictionary_encode()
    clean = pc.utf8_trim(pc.utf8_lower(coded.dictionary), characters=EDGE_CHARS)
    keep = pc.not_equal(clean, "").to_numpy(zero_copy_only=False)
    codes = coded.indices.to_numpy()
    offsets = split.offsets.to_numpy().astype(np.int64)
    offsets -= offsets[0]
    kept = keep[codes] if len(codes) else np.zeros(0, bool)
    return hash_words(clean)[codes[kept]], np.concatenate([[0], np.cumsum(kept)])[offsets]


def shingles(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside each document, and their offsets.

    A document with fewer words, but at least one, has one shingle of all its words.
    """
    lengths = np.diff(offsets)
    counts = np.where(lengths > 0, np.maximum(lengths - size + 1, 1), 0)
    out = np.concatenate([[0], np.cumsum(counts)])
    owner = np.repeat(np.arange(len(lengths)), counts)
    at = np.arange(out[-1]) - out[owner] + offsets[owner]
    end = offsets[owner + 1]
    value = np.zeros(len(at), np.uint64)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    short = lengths[owner] < size
    for k in range(size):
        word = padded[at + k]
        if short.any():
            word = np.where(short & (at + k >= end), np.uint64(0), word)
        value = value * np.uint64(0x9E3779B97F4A7C15) + word
    return mix(value), out
