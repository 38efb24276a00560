"""Toxicity of documents from a weighted lexicon.

Texts are folded first: lower case, look-alike letters of other scripts as Latin ones,
hidden characters dropped, and digits and signs inside words as the letters they stand
for. The lexicon holds beginnings of words and whole words that toxic documents contain
much more often than others, weighted by their log odds, and exceptions: longer words and
pairs of words that hold an entry but are as common in clean documents. An Aho-Corasick
automaton finds the longest entry at each place. A document's weight is the sum over the
different entries found, set against its length; a logistic curve fitted on documents the
lexicon has not seen turns both into a probability.
"""

from __future__ import annotations

import dataclasses
import math
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from typoclock.llm.tables import extended, stored

# Letters of other scripts that look like the Latin letter below them.
LOOK_ALIKE = "абвекмнорстухіјѕԁɡӏαβεικνορτυχωı"
LATIN_FOR = "abbekmhopctyxijsdglabeiknoptuxwi"
FULL_WIDTH = "".join(chr(0xFF41 + k) for k in range(26))
ALPHABET = "".join(chr(ord("a") + k) for k in range(26))
HIDDEN = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
# Digits and signs written for letters; l, 1 and i count as one letter.
SUBSTITUTES = "013457@$l"
LETTERS_FOR = "oieastasi"

TRAINING_ROWS = 4_000  # documents of each label
SHORTEST, LONGEST = 4, 12  # letters of a word's beginning
MIN_COUNT = 3
MIN_WEIGHT = 1.5
MIN_EVIDENCE = 20.0  # likelihood ratio statistic; chance gives as much once in 100,000 entries
SPECIFIC = 0.7  # how much heavier a longer entry must be than the shorter one it begins with
PRIOR_WORDS = 20


def folded_words(text: Column) -> Column:
    """The words of a text as an array, folded."""
    text = F.lower(F.coalesce(text, F.lit("")))
    text = F.translate(text, LOOK_ALIKE + FULL_WIDTH + HIDDEN, LATIN_FOR + ALPHABET)
    words = F.array_remove(F.split(text, r"[^\p{L}\p{M}\p{N}@$]+"), "")
    return F.transform(words, lambda w: F.when(w.rlike(r"\p{L}"), F.translate(w, SUBSTITUTES, LETTERS_FOR)).otherwise(w))


def joined(words: Column) -> Column:
    """Words in one string with a space on both sides of each, so that entries can name where a word begins and ends."""
    return F.concat(F.lit(" "), F.array_join(words, "  "), F.lit(" "))


@dataclasses.dataclass
class ToxicityModel:
    """Weights of entries (0 for exceptions) and the curve from features to a probability."""

    entries: dict[str, float]
    curve: np.ndarray

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for entry, weight in self.entries.items():
            found.add_word(entry, (entry, weight))
        found.make_automaton()
        return found

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.curve, -30, 30)))


def find_entries(automaton: ahocorasick.Automaton, text: str) -> Iterator[tuple[int, str, float]]:
    """End, entry and weight of the longest entries in a joined text, from left to right."""
    if len(automaton):
        for end, (entry, weight) in automaton.iter_long(text):
            yield end + 1, entry, weight


def features(automaton: ahocorasick.Automaton, texts: list[str], sizes: list[int]) -> np.ndarray:
    """Per text: weight of its different entries per word and altogether, its length, and a constant."""
    total = np.array([sum({e: w for _, e, w in find_entries(automaton, t)}.values()) for t in texts], float)
    size = np.array(sizes, float)
    return np.stack([np.minimum(100 * total / (size + PRIOR_WORDS), 50), np.log1p(total), np.log(size + PRIOR_WORDS), np.ones(len(size))], axis=1)


def _log_odds(toxic: int, clean: int, n_toxic: int, n_clean: int) -> float:
    return math.log((toxic + 0.5) / (n_toxic + 1)) - math.log((clean + 0.5) / (n_clean + 1))


def _evidence(toxic: int, clean: int, n_toxic: int, n_clean: int) -> float:
    """Likelihood ratio statistic of an entry's occurrences against the labels' shares."""
    share, both = n_toxic / (n_toxic + n_clean), toxic + clean
    return 2 * sum(n * math.log(n / (both * p)) for n, p in ((toxic, share), (clean, 1 - share)) if n)


def _label_counts(entries: DataFrame) -> DataFrame:
    """How often each entry stands in documents of either label."""
    return entries.groupBy("entry").agg(F.count_if("toxic").alias("t"), F.count_if(~F.col("toxic")).alias("c"))


def _entry_counts(sample: DataFrame) -> DataFrame:
    """Occurrences of all beginnings of words per label; the empty entry has the totals.

    A word counts once with the same word before it, so copied texts and repeated
    words are no further evidence.
    """
    pairs = F.arrays_zip(F.col("before"), F.col("words"))
    placed = sample.select("toxic", "words", F.concat(F.array(F.lit("")), "words").alias("before")).select("toxic", F.explode(pairs).alias("at"))
    words = _label_counts(placed.where("at.words is not null").distinct().select("toxic", F.col("at.words").alias("entry")))
    lengths = F.filter(F.sequence(F.lit(SHORTEST), F.lit(LONGEST)), lambda k: k <= F.length("entry"))
    beginnings = F.transform(lengths, lambda k: F.concat(F.lit(" "), F.substr("entry", F.lit(1), k)))
    every = words.select("t", "c", F.explode(F.concat(F.array(F.lit("")), beginnings)).alias("entry"))
    return stored(every.groupBy("entry").agg(F.sum("t").alias("t"), F.sum("c").alias("c")), "toxicity-counts")


def choose_entries(counts: dict[str, tuple[int, int]], n_toxic: int, n_clean: int) -> dict[str, float]:
    """Weighted lexicon from counts per label: of entries that say the same, the one that covers most.

    A beginning is left out if one with a letter more keeps nearly all its occurrences in
    toxic documents, and so is a longer one that is not clearly heavier than a shorter one it begins with.
    """
    replaced = {e[:-1] for e, (t, _) in counts.items() if e[:-1] in counts and t >= 0.95 * counts[e[:-1]][0]}
    chosen: dict[str, float] = {}
    for entry in sorted(counts, key=lambda e: (len(e), e)):
        weight = _log_odds(*counts[entry], n_toxic, n_clean)
        shorter = next((chosen[entry[:k]] for k in range(len(entry) - 1, SHORTEST, -1) if entry[:k] in chosen), 0.0)
        sure = _evidence(*counts[entry], n_toxic, n_clean) >= MIN_EVIDENCE
        if sure and entry not in replaced and weight >= max(MIN_WEIGHT, shorter + SPECIFIC * (shorter > 0)):
            chosen[entry] = weight
    return chosen


def _exceptions(sample: DataFrame, entries: dict[str, float], n_toxic: int, n_clean: int) -> dict[str, float]:
    """Whole words and pairs of words around an entry that are no likelier in toxic documents."""
    automaton = ToxicityModel(entries, np.zeros(4)).automaton()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                around = set()
                for end, entry, _ in find_entries(automaton, text):
                    start, stop = end - len(entry), text.index(" ", end - 1) + 1
                    before, after = text.rfind(" ", 0, max(start - 2, 0)), text.find(" ", stop + 1)
                    around.add(text[start:stop])
                    if start:
                        around.add(text[before:stop])
                    if after > 0:
                        around.add(text[start : after + 1])
                rows += [(phrase, toxic) for phrase in around]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.bool_())], ["entry", "toxic"])

    found = _label_counts(sample.select("text", "toxic").mapInArrow(run, "entry string, toxic boolean")).where(f"c >= {MIN_COUNT}")
    return {r.entry: 0.0 for r in found.collect() if _log_odds(r.t, r.c, n_toxic, n_clean) < MIN_WEIGHT / 2}


def _fit_curve(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Logistic regression by Newton's method."""
    curve = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        slope = x.T @ (p - y) + ridge * curve
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(curve)), slope)
        curve -= np.clip(step, -2, 2)
    return curve


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", max_rows: int = TRAINING_ROWS
) -> ToxicityModel:
    """Learn lexicon, exceptions and curve from at most ``max_rows`` documents of each label.

    The labels are drawn by a hash of their id. A quarter of them is kept for the curve.
    Null labels and labels without a document are not used. Where one of the labels is
    missing nothing can be learned: every text then scores the share of toxic labels, or
    0 without any label.
    """
    known = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), (F.col(label_col) == 1).alias("toxic"))
    drawn = [known.where(one).orderBy(F.xxhash64("id"), "id").limit(max_rows) for one in (F.col("toxic"), ~F.col("toxic"))]
    drawn = drawn[0].unionByName(drawn[1])
    sample = stored(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .join(F.broadcast(drawn), "id")
        .select("toxic", (F.pmod(F.xxhash64(F.col("id") + 1), F.lit(4)) == 0).alias("for_curve"), folded_words(F.col("text")).alias("words")),
        "toxicity-sample",
    )
    size = {(r.toxic, r.for_curve): r["count"] for r in sample.groupBy("toxic", "for_curve").count().collect()}
    n_toxic, n_clean = size.get((True, False), 0), size.get((False, False), 0)
    if not n_toxic or not n_clean:
        return ToxicityModel({}, np.array([0, 0, 0, 30.0 if n_toxic else -30.0]))
    counts = _entry_counts(sample.where(~F.col("for_curve")))
    total = counts.where("entry = ''").first()
    telling = counts.where(f"t >= {MIN_COUNT} and t * {total.c} > 2 * c * {total.t} and entry != ''")
    lexicon = choose_entries({r.entry: (r.t, r.c) for r in telling.collect()}, total.t, total.c)
    texts = sample.select("toxic", "for_curve", joined(F.col("words")).alias("text"), F.size("words").alias("size"))
    lexicon |= _exceptions(texts.where(~F.col("for_curve")), lexicon, n_toxic, n_clean)
    model = ToxicityModel(lexicon, np.zeros(4))
    tried = texts.where("for_curve") if size.get((True, True)) and size.get((False, True)) else texts
    rows = _with_features(tried, model, "text", "size").select("features", "toxic").toArrow()
    x = np.array(rows["features"].to_pylist())
    model.curve = _fit_curve(x, rows["toxic"].to_numpy().astype(float))
    return model


def _with_features(rows: DataFrame, model: ToxicityModel, text_col: str, size_col: str) -> DataFrame:
    schema = extended(rows.schema, features="array<double>")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = model.automaton()
        for batch in batches:
            found = features(automaton, batch[text_col].to_pylist(), batch[size_col].to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(found), pa.list_(pa.float64()))], [*batch.schema.names, "features"])

    return rows.mapInArrow(run, schema)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Add ``score``, the probability from 0 to 1 that a text is toxic, and ``terms``, the entries found in it.

    Whole texts are read; null counts as an empty text, which gets a score like any other.
    Columns with the added names are replaced. Terms are written folded, with a space
    where a word begins or ends.
    """
    docs = docs.drop("score", "terms")
    schema = extended(docs.schema, score="double", terms="array<string>")
    words = folded_words(F.col(text_col))
    rows = docs.select(F.struct("*").alias("row"), words.alias("words")).select("row", joined(F.col("words")).alias("text"), F.size("words").alias("size"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = model.automaton()
        for batch in batches:
            texts = batch["text"].to_pylist()
            scores = model.scores(features(automaton, texts, batch["size"].to_pylist()))
            terms = [sorted({e for _, e, w in find_entries(automaton, t) if w}) for t in texts]
            yield pa.RecordBatch.from_arrays([*batch["row"].flatten(), pa.array(scores), pa.array(terms, pa.list_(pa.string()))], schema.names)

    return rows.mapInArrow(run, schema)
