"""Credentials in texts: fixed patterns, and strings that look drawn at random.

Two character Markov models, one of random strings and one of ordinary words, give
every long token a log-likelihood ratio. Both are trained from labelled samples;
all of it runs as Spark expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
KINDS = ("assign", "access", "hex", "random")
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
ORDINARY = r"[A-Za-z][A-Za-z_-]{5,}"
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
MAX_SAMPLES = 20_000
MIN_RATIO = 0.5  # mean log-likelihood ratio per character pair

_SPANS = "array<struct<start:int,kind:int,end:int>>"


def _found(text: Column, pattern: str, kind: int, keep) -> Column:
    """Spans of all matches that ``keep`` accepts, as code points with the end exclusive.

    Splitting at the pattern gives the gaps between matches, so running sums of
    the lengths are the positions.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("match"))
    step = lambda acc, x: F.struct(
        (acc["at"] + F.length(x["gap"]) + F.coalesce(F.length(x["match"]), F.lit(0))).alias("at"),
        F.when(
            keep(x["match"]),
            F.concat(
                acc["spans"],
                F.array(
                    F.struct(
                        (acc["at"] + F.length(x["gap"])).alias("start"),
                        F.lit(kind).alias("kind"),
                        (acc["at"] + F.length(x["gap"]) + F.length(x["match"])).alias("end"),
                    )
                ),
            ),
        )
        .otherwise(acc["spans"])
        .alias("spans"),
    )
    empty = F.array().cast(_SPANS)
    start = F.struct(F.lit(0).alias("at"), empty.alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(pairs, start, step, lambda acc: acc["spans"])).otherwise(empty)


def _pair_number(value: Column, at: Column) -> Column:
    """Number of the character pair at ``at``, from 1; characters outside the alphabet share one class."""
    code = lambda k: F.instr(F.lit(ALPHABET), F.substring(value, k, F.lit(1)))
    return code(at) * (len(ALPHABET) + 1) + code(at + 1) + 1


def _pairs(value: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.length(value) - 1), lambda k: _pair_number(value, k))


def labelled_samples(docs: DataFrame, text_col: str = "text", max_samples: int = MAX_SAMPLES) -> DataFrame:
    """Strings labelled by the fixed patterns: their values are random, other words of the same texts are ordinary.

    At most ``max_samples`` distinct strings per label, chosen by hash.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    hit = docs.select(text.alias("text")).where(F.col("text").rlike(f"{HEX}|{ACCESS}"))
    sample = lambda pattern, label: (
        hit.select(F.explode(F.regexp_extract_all("text", F.lit(pattern), F.lit(0))).alias("value"))
        .distinct()
        .orderBy(F.xxhash64("value"), "value")
        .limit(max_samples)
        .withColumn("is_random", F.lit(label))
    )
    return sample(f"{HEX}|{ACCESS}", True).unionByName(sample(rf"(?<![\w+/=-]){ORDINARY}(?![\w+/=-])", False))


def train_markov(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio (random against ordinary) of every character pair, from ``value`` and ``is_random``.

    A pair that is rare after its first character is judged by how common its second is at all.
    """
    width = len(ALPHABET) + 1
    counts = (
        samples.where(F.length("value") > 1)
        .select("is_random", F.explode(_pairs(F.col("value"))).alias("pair"))
        .groupBy("pair")
        .agg(F.count_if("is_random").alias("random"), F.count_if(~F.col("is_random")).alias("ordinary"))
        .collect()  # at most one row per pair of characters
    )
    seen = {r["pair"] - 1: (r["random"], r["ordinary"]) for r in counts}

    def log_model(k: int) -> list[float]:
        rows = [[seen.get(a * width + b, (0, 0))[k] for b in range(width)] for a in range(width)]
        single = [sum(row[b] for row in rows) + 0.5 for b in range(width)]
        total = sum(single)
        return [math.log((n + 5 * single[b] / total) / (sum(row) + 5)) for row in rows for b, n in enumerate(row)]

    return [random - ordinary for random, ordinary in zip(log_model(0), log_model(1))]


def find_secrets(docs: DataFrame, ratios: list[float], text_col: str = "text", min_ratio: float = MIN_RATIO) -> DataFrame:
    """Add ``secrets``: an array of (start, kind, end) over the whole text, in order; kinds number ``KINDS``.

    Random-looking tokens that overlap a pattern's span are left out, so the
    patterns' spans never change. Null and empty texts have none. A column named
    ``secrets`` is replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    table = F.expr("array(" + ",".join(f"{r:.5f}D" for r in ratios) + ")")
    is_random = lambda value: (
        F.aggregate(_pairs(value), F.lit(0.0), lambda total, pair: total + F.element_at(table, pair))
        >= (F.length(value) - 1) * min_ratio
    )
    base = F.concat(
        _assigned(text),
        _found(text, ACCESS, 1, lambda m: m.isNotNull()),
        _found(text, HEX, 2, lambda m: m.isNotNull()),
    )
    docs = docs.withColumns({"_base": base, "_random": _found(text, TOKEN, 3, lambda m: m.isNotNull() & is_random(m))})
    free = lambda s: ~F.exists("_base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    return docs.withColumn("secrets", F.array_sort(F.concat("_base", F.filter("_random", free)))).drop("_base", "_random")


def _assigned(text: Column) -> Column:
    """Assignments whose value, what follows the last of the separating signs, has 12 characters or more."""
    value = lambda m: F.regexp_extract(m, ASSIGN, 2)
    return _found(text, ASSIGN, 0, lambda m: m.isNotNull() & (F.length(value(m)) >= 12))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    name = lambda kind: F.element_at(F.array(*map(F.lit, KINDS)), kind + 1)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s["kind"]), s["start"], s["end"])), ",")
