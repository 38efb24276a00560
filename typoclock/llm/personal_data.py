"""Personal data in texts: fixed patterns, and a conditional random field for what they miss.

The linear-chain model reads the shapes of words that hold a digit or an @ and of
their neighbours. Other words never carry a label, so they cut a text into short
chains that are decoded on their own, many at a time in numpy.
"""

from __future__ import annotations

import dataclasses
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typoclock.llm.tables import extended
from typoclock.llm.words import text_slices

KINDS = ("email", "ip", "card", "phone")
LABELS = ("O", *(f"{place}-{kind}" for kind in KINDS for place in "BI"))
SHAPES = 1 << 12
TRAINING_CHAINS = 3_000

_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_WORD = re.compile(r"(?<!\S)[^\s0-9@]*[0-9@]\S*")
_MARKED = re.compile(r"[0-9@]")


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of the fixed patterns, ordered by kind and start."""
    if not _MARKED.search(text):
        return []
    found = [(0, *m.span()) for m in _EMAIL.finditer(text)] if "@" in text else []
    found += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append((2, *m.span()))
    if "+" in text:
        found += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


def _shape(word: str) -> str:
    """Letters as a or A, digits as 9; runs longer than four count as four."""
    word = re.sub(r"[^\W\d_]", lambda m: "A" if m[0].isupper() else "a", re.sub(r"\d", "9", word))
    return re.sub(r"(.)\1{4,}", r"\1\1\1\1", word)


def chains(text: str) -> list[list[tuple[int, int, str, str]]]:
    """Runs of neighbouring words with a digit or @: (start, end, word before the run, word after it) per word."""
    out: list[list] = []
    for m in _WORD.finditer(text):
        if not (out and text[out[-1][-1][1] : m.start()].isspace()):
            out.append([])
        out[-1].append((*m.span(), "", ""))
    for chain in out:
        before, after = text[max(0, chain[0][0] - 24) : chain[0][0]].split(), text[chain[-1][1] : chain[-1][1] + 24].split()
        chain[0] = (*chain[0][:2], before[-1] if before else "", chain[0][3])
        chain[-1] = (*chain[-1][:3], after[0] if after else "")
    return out


def features(text: str, chain: list[tuple[int, int, str, str]]) -> list[list[int]]:
    """Four numbers per word: its shape, the shapes around it and its characters' kinds."""
    shapes = [_shape(text[a:b]) for a, b, _, _ in chain]
    before = [_shape(chain[0][2]), *shapes[:-1]]
    after = [*shapes[1:], _shape(chain[-1][3])]
    slot = lambda *parts: zlib.crc32("\0".join(parts).encode("utf-8", "replace")) % SHAPES
    return [
        [slot("w", s), slot("b", p, s[:3]), slot("a", n, s[:3]), slot("k", "".join(sorted(set(s))))]
        for s, p, n in zip(shapes, before, after)
    ]


@dataclasses.dataclass
class ChainModel:
    """Weights of the random field: features by labels, and steps from label to label."""

    emit: np.ndarray
    step: np.ndarray

    def decode(self, rows: list[list[list[int]]]) -> list[np.ndarray]:
        """The best labels of each chain (Viterbi), all chains of a batch side by side."""
        if not rows:
            return []
        lengths = np.array([len(r) for r in rows])
        order = np.argsort(-lengths, kind="stable")
        best = np.empty((len(rows), 0))
        back: list[np.ndarray] = []
        for t in range(lengths.max()):
            active = order[: np.searchsorted(-lengths[order], -t, side="left")]
            score = self.emit[np.array([rows[k][t] for k in active])].sum(1)
            if t == 0:
                best = np.zeros((len(rows), len(LABELS)))
                best[active] = score
                continue
            paths = best[active][:, :, None] + self.step
            back.append(np.zeros((len(rows), len(LABELS)), np.int8))
            back[-1][active] = paths.argmax(1)
            best[active] = paths.max(1) + score
        label = best.argmax(1)
        out = np.zeros((len(rows), lengths.max()), np.int8)
        for t in range(lengths.max() - 1, -1, -1):
            live = lengths > t
            out[live, t] = label[live]
            if t:
                label = np.where(live, back[t - 1][np.arange(len(rows)), label], label)
        return [out[k, :n] for k, n in enumerate(lengths)]


def labelled_chains(docs: DataFrame, text_col: str = "text", max_chains: int = TRAINING_CHAINS) -> DataFrame:
    """A small labelled table, ``features`` and ``labels`` per chain, marked by the fixed patterns.

    At most ``max_chains`` distinct chains, chosen by hash from all documents.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            rows = set()
            for text in batch.column("text").to_pylist():
                if not text or not _MARKED.search(text):
                    continue
                spans = sorted((a, b, kind) for kind, a, b in pattern_spans(text))
                for chain in chains(text):
                    labels, last = [], None
                    near = [s for s in spans if s[0] < chain[-1][1] and s[1] > chain[0][0]]
                    for a, b, _, _ in chain:
                        span = next((s for s in near if s[0] < b and s[1] > a), None)
                        labels.append(0 if span is None else 1 + 2 * span[2] + (span == last))
                        last = span
                    rows.add((tuple(x for f in features(text, chain) for x in f), tuple(labels)))
            yield pa.RecordBatch.from_arrays([pa.array([list(r[k]) for r in rows], pa.list_(pa.int32())) for k in (0, 1)], ["features", "labels"])

    table = docs.select(F.col(text_col).alias("text")).mapInArrow(run, "features array<int>, labels array<int>")
    return table.distinct().orderBy(F.xxhash64("features", "labels")).limit(max_chains)


def _logsumexp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def fit_chains(labelled: DataFrame, passes: int = 60, rate: float = 0.1, decay: float = 1e-4) -> ChainModel:
    """Maximise the likelihood of the labelled chains by AdaGrad; without any, every word gets label O."""
    n = len(LABELS)
    emit, step = np.zeros((SHAPES, n)), np.zeros((n, n))
    groups: dict[int, list] = {}
    for row in labelled.collect():  # a small table by its parameter
        groups.setdefault(len(row["labels"]), []).append((np.reshape(row["features"], (-1, 4)), row["labels"]))
    if not groups:
        emit[:, 0] = 1.0
        return ChainModel(emit, step)
    batches = [(np.stack([f for f, _ in g]), np.array([y for _, y in g])) for g in groups.values()]
    size = sum(len(y) for _, y in batches)
    squares = [np.full_like(emit, 1e-8), np.full_like(step, 1e-8)]
    for _ in range(passes):
        grads = [-decay * emit, -decay * step]
        for x, y in batches:
            score = emit[x].sum(2)
            forward, backward = np.zeros_like(score), np.zeros_like(score)
            forward[:, 0] = score[:, 0]
            for t in range(1, y.shape[1]):
                forward[:, t] = _logsumexp(forward[:, t - 1, :, None] + step, 1) + score[:, t]
            for t in range(y.shape[1] - 2, -1, -1):
                backward[:, t] = _logsumexp(step + (backward[:, t + 1] + score[:, t + 1])[:, None, :], 2)
            total = _logsumexp(forward[:, -1], 1)
            wrong = np.eye(n)[y] - np.exp(forward + backward - total[:, None, None])
            for k in range(4):
                np.add.at(grads[0], x[:, :, k].reshape(-1), wrong.reshape(-1, n) / size)
            for t in range(1, y.shape[1]):
                joint = forward[:, t - 1, :, None] + step + (score[:, t] + backward[:, t])[:, None, :] - total[:, None, None]
                np.add.at(grads[1], (y[:, t - 1], y[:, t]), 1 / size)
                grads[1] -= np.exp(joint).sum(0) / size
        for weights, square, grad in zip((emit, step), squares, grads):
            square += grad * grad
            weights += rate * grad / np.sqrt(square)
    return ChainModel(emit, step)


def _model_spans(text: str, chain: list, labels: np.ndarray, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Labelled runs of words, without punctuation at their ends, that overlap no span in ``taken``."""
    spans: list[list[int]] = []
    for (a, b, _, _), label in zip(chain, labels):
        if not label:
            continue
        kind, inside = divmod(int(label) - 1, 2)
        if inside and spans and spans[-1][0] == kind and text[spans[-1][2] : a].isspace():
            spans[-1][2] = b
        else:
            spans.append([kind, a, b])
    out = []
    for kind, a, b in spans:
        while a < b and not text[a].isalnum() and text[a] not in "+(":
            a += 1
        while b > a and not text[b - 1].isalnum():
            b -= 1
        if a < b and not any(x < b and a < y for _, x, y in taken):
            out.append((kind, a, b))
    return out


def find_personal_data(docs: DataFrame, model: ChainModel, text_col: str = "text") -> DataFrame:
    """Add ``found`` and ``added``: arrays of (kind, start, end) from the patterns and from the model.

    Positions count code points of the whole text, with the end exclusive; kinds
    number ``KINDS``. The model's spans never overlap a pattern's. Null and empty texts
    have none. Columns with these names are replaced.
    """
    docs = docs.drop("found", "added")
    kind = "array<struct<kind:int,start:int,end:int>>"
    schema = extended(docs.schema, found=kind, added=kind)
    arrow = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]))
    as_rows = lambda spans: [dict(zip(("kind", "start", "end"), s)) for s in spans]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text_col):
            texts = batch.column(text_col).to_pylist()
            found = [pattern_spans(t) if t else [] for t in texts]
            added: list[list] = [[] for _ in texts]
            work = [(k, c) for k, t in enumerate(texts) if t and _MARKED.search(t) for c in chains(t)]
            for (k, chain), labels in zip(work, model.decode([features(texts[k], c) for k, c in work])):
                if labels.any():
                    added[k] += _model_spans(texts[k], chain, labels, found[k])
            columns = [pa.array([as_rows(sorted(s)) for s in spans], arrow) for spans in (found, added)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "found", "added"])

    return docs.mapInArrow(run, schema)
