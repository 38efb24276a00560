"""Document quality from pooled word vectors and a small neural network.

Word vectors come from random indexing: each word has a sparse random index
vector, and its own vector is the sum of the index vectors of the words around it.
A document is the mean and the spread of its words' vectors; a two-layer network
turns that into a probability, and one temperature, fitted on rows the network has
not seen, calibrates it.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typoclock.llm.tables import extended
from typoclock.llm.words import EDGE_CHARS, hash_words, text_slices, texts_of

SLOTS = 1 << 14
REPEATED = SLOTS - 1
DIMENSIONS = 48
WINDOW = 2
TRAINING_ROWS = 4_000
PRIOR_WORDS = 10
HIDDEN = 32


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Two slots for every word, and the offsets: one for its letters, and one for its case and punctuation.

    A word that repeats the one before it has slot ``REPEATED`` as its second.
    """
    split = pc.utf8_split_whitespace(texts)
    coded = split.flatten().dictionary_encode()
    words = coded.dictionary
    lowered = pc.utf8_lower(words)
    stems = pc.utf8_trim(lowered, characters=EDGE_CHARS)
    # The shape keeps punctuation, with letters as a and A and digits as 9, repeats as one.
    shape = words
    for pattern, sign in ((r"\p{Lu}{2,}", "AA"), (r"\p{Ll}+", "a"), (r"\p{N}+", "9")):
        shape = pc.replace_substring_regex(shape, pattern, sign)
    table = np.stack([hash_words(stems) % np.uint64(SLOTS // 2), hash_words(shape) % np.uint64(SLOTS // 2) + np.uint64(SLOTS // 2)], axis=1)
    offsets = split.offsets.to_numpy().astype(np.int64)
    slots = table.astype(np.int64)[coded.indices.to_numpy()]
    offsets -= offsets[0]
    again = np.zeros(len(slots), bool)
    again[1:] = slots[1:, 0] == slots[:-1, 0]
    again[offsets[:-1][np.diff(offsets) > 0]] = False
    slots[again, 1] = REPEATED
    return slots.reshape(-1), 2 * offsets


def index_vectors() -> np.ndarray:
    """One sparse random vector of -1, 0 and 1 per slot, the same in every process."""
    rng = np.random.default_rng(1)
    return rng.choice([-1.0, 0.0, 1.0], (SLOTS, DIMENSIONS), p=[0.05, 0.9, 0.05]).astype(np.float32)


def word_vectors(slots: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of the index vectors around each slot's occurrences, at unit length; unseen slots keep their own."""
    index, total = index_vectors(), np.zeros((SLOTS, DIMENSIONS), np.float32)
    slots = slots.astype(np.int32)  # a pair of slots fits as well
    owner = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))
    for step in range(1, 2 * WINDOW + 1):
        near = owner[step:] == owner[:-step]
        pairs = np.concatenate([slots[:-step][near] * SLOTS + slots[step:][near], slots[step:][near] * SLOTS + slots[:-step][near]])
        pair, count = np.unique(pairs, return_counts=True)
        for a in range(0, len(pair), 100_000):
            slot, other = np.divmod(pair[a : a + 100_000], SLOTS)
            starts = np.flatnonzero(np.diff(slot, prepend=-1))
            near = index[other] * np.log1p(count[a : a + 100_000])[:, None].astype(np.float32)
            total[slot[starts]] += np.add.reduceat(near, starts)
    total += index
    return total / np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1e-6)


def moments(vectors: np.ndarray, slots: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum and sum of squares of each document's word vectors, and their number."""
    lengths = np.diff(offsets)
    out = np.zeros((2, len(lengths), DIMENSIONS), np.float32)
    full = np.flatnonzero(lengths)
    for rows in np.array_split(full, max(1, len(slots) // 100_000)):
        if not len(rows):
            continue
        a, b = offsets[rows[0]], offsets[rows[-1] + 1]
        values, starts = vectors[slots[a:b]], offsets[rows] - a
        out[0, rows] = np.add.reduceat(values, starts)
        out[1, rows] = np.add.reduceat(values * values, starts)
    return out[0], out[1], lengths[:, None]


@dataclasses.dataclass
class QualityModel:
    vectors: np.ndarray
    prior: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def pooled(self, slots: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mean and standard deviation of each document's word vectors.

        Every document counts ``PRIOR_WORDS`` average words as well, so short and
        empty texts stay close to the average.
        """
        total, square, n = moments(self.vectors, slots, offsets)
        mean = (total + PRIOR_WORDS * self.prior[0]) / (n + PRIOR_WORDS)
        square = (square + PRIOR_WORDS * self.prior[1]) / (n + PRIOR_WORDS)
        return np.hstack([mean, np.sqrt(np.maximum(square - mean * mean, 0))])

    def logits(self, features: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh((features - self.centre) / self.scale @ w1 + b1) @ w2 + b2

    def scores(self, texts: pa.Array) -> np.ndarray:
        logits = self.logits(self.pooled(*_tokens(texts))) / self.temperature
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def _train(features: np.ndarray, labels: np.ndarray, steps: int = 600, rate: float = 0.01, decay: float = 1e-3) -> list[np.ndarray]:
    """Adam on the weighted log loss, both labels with the same total weight."""
    rng = np.random.default_rng(2)
    layers = [rng.normal(0, features.shape[1] ** -0.5, (features.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
    first, second = [np.zeros_like(x) for x in layers], [np.zeros_like(x) for x in layers]
    weight = 1.0 / len(labels)
    for step in range(1, steps + 1):
        hidden = np.tanh(features @ layers[0] + layers[1])
        error = (1 / (1 + np.exp(-(hidden @ layers[2] + layers[3]))) - labels) * weight
        back = np.outer(error, layers[2]) * (1 - hidden**2)
        grads = [features.T @ back + decay * layers[0], back.sum(0), hidden.T @ error + decay * layers[2], np.array([error.sum()])]
        for k, g in enumerate(grads):
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.999 * second[k] + 0.001 * g * g
            layers[k] = layers[k] - rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return layers


def fit_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", max_rows: int = TRAINING_ROWS
) -> QualityModel:
    """Fit word vectors, network and temperature on the texts of at most ``max_rows`` labels.

    The labels are drawn by a hash of their id, so every run draws the same ones, and
    only their documents leave the scan. Null labels and labels without a document
    are not used. Without any the model scores every text 0.5.
    """
    drawn = (
        labels.where(F.col(label_col).isNotNull())
        .select(id_col, F.col(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64(id_col), "label")
        .limit(max_rows)
    )
    sample = (
        docs.select(id_col, F.coalesce(F.col(text_col), F.lit("")).alias("text"))
        .join(F.broadcast(drawn), id_col)
        .orderBy(id_col, "text")
        .select("text", "label")
        .toArrow()
        .combine_chunks()
    )
    width = 2 * DIMENSIONS
    if not sample.num_rows:
        return QualityModel(index_vectors(), np.zeros((2, DIMENSIONS)), np.zeros(width), np.ones(width), [np.zeros((width, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1)])
    slots, offsets = _tokens(sample["text"].combine_chunks())
    labels = sample["label"].to_numpy().astype(float)
    vectors = word_vectors(slots, offsets)
    total, square, n = moments(vectors, slots, offsets)
    prior = np.stack([total.sum(0), square.sum(0)]) / max(1, n.sum())
    model = QualityModel(vectors, prior, np.zeros(width), np.ones(width), [])
    features = model.pooled(slots, offsets).astype(float)
    held = np.arange(len(labels)) % 5 == 0 if len(labels) >= 50 else np.ones(len(labels), bool)
    used = ~held if len(labels) >= 50 else held
    model.centre, model.scale = features[used].mean(0), features[used].std(0) + 1e-3
    model.layers = _train((features[used] - model.centre) / model.scale, labels[used])
    logits = model.logits(features[held])
    loss = lambda t: np.logaddexp(0, np.where(labels[held] == 1, -1, 1) * logits / t).mean()
    model.temperature = float(min(np.geomspace(0.25, 20, 60), key=loss))
    return model


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """Add ``score``, the probability from 0 to 1 that a text is good; a column of that name is replaced.

    Whole texts are read; null counts as an empty text, which gets a score like any other.
    """
    docs = docs.drop("score")
    schema = extended(docs.schema, score="double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text_col):
            scores = model.scores(texts_of(batch, text_col))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, "score"])

    return docs.mapInArrow(run, schema)
