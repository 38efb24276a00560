"""Dictionary preparation, the fuzzy dictionary join, nearest spellings and scores.

The match is a blocked, bounded-distance join. A vocabulary token (at least
``min_word_len`` code points) is compared only with dictionary words of the same
language that start with the same code point and whose length differs by at
most ``max_length_diff``; blocking is part of the meaning, not just a speed-up.
The distance is Levenshtein over code points with unit costs (an adjacent swap
costs 2), computed by Spark's three-argument ``levenshtein``, which stops early
and returns -1 above the limit.

Plan shape:

* The vocabulary is distinct ``(lang, token)``; each token is matched once,
  however often it occurs, and shared across days.
* Tokens found in the dictionary are answered by an equi-join (distance 0, the
  token itself); only the rest enter the fuzzy join.
* The fuzzy side is hash-partitioned by ``(lang, token)`` with an explicit
  partition count, exploded to the allowed word lengths, and joined to the
  broadcast dictionary on ``(lang, first code point, length)``. The dictionary
  is broadcast only after its row count is checked (a shuffle join is used
  beyond the limit). The nearest-word aggregation then reuses the
  ``(lang, token)`` partitioning, so it needs no further shuffle.
* Scores join token occurrences to their verdicts with a salted join, since a
  few words make up a large share of all occurrences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from typoclock.functions.text import clean_text, first_char, split_tokens
from typoclock.operators.skew import heavy_keys, salted_join

MIN_WORD_LEN = 4
MAX_LENGTH_DIFF = 1
MAX_EDIT_DIST = 3

# Dictionaries above this many rows are joined with a shuffle instead of a broadcast.
DICTIONARY_BROADCAST_ROWS = 5_000_000
BLOCK_PARTS = 64

SCORE_COLUMNS = (
    "tweet_id",
    "source_day",
    "user_id",
    "lang",
    "time_bucket",
    "ts",
    "hour",
    "clean_text",
    "num_words",
    "num_mistakes",
    "mistake_ratio",
)
SCORE_SCHEMA = (
    "tweet_id long, source_day date, user_id long, lang string, time_bucket string, ts timestamp_ntz, hour int, "
    "clean_text string, num_words long, num_mistakes long, mistake_ratio double"
)
SPELLING_COLUMNS = ("tweet_word", "lang", "correct_words", "edit_distance")
TOKEN_COLUMNS = ("source_day", "id", "user_id", "lang", "time_bucket", "position", "token")


# ---------------------------------------------------------------- dictionary


def clean_entries(entries: DataFrame, mode: str = "span") -> DataFrame:
    """Raw entries ``(lang, line_no, entry)`` with ``word``: the cleaned entry, null if empty."""
    w = clean_text("entry", mode)
    return entries.withColumn("word", F.when(w != "", w))


def prepare_dictionary(entries: DataFrame, mode: str = "span") -> DataFrame:
    """Distinct ``(lang, word)`` of cleaned entries; entries cleaning to '' drop.

    Entries are cleaned by the same rules as post text and never split, so
    multi-word entries stay whole.
    """
    return clean_entries(entries, mode).where(F.col("word").isNotNull()).select("lang", "word").distinct()


def dictionary_audit(entries: DataFrame, mode: str = "span") -> DataFrame:
    """Each entry with its cleaned word and status ``kept``, ``duplicate`` or ``empty``.

    The first line of each ``(lang, word)`` is kept. The word list is a fixed,
    bounded input, so the per-word window is small.
    """
    c = clean_entries(entries, mode)
    first = F.min("line_no").over(Window.partitionBy("lang", "word"))
    status = (
        F.when(F.col("word").isNull(), F.lit("empty"))
        .when(F.col("line_no") == first, F.lit("kept"))
        .otherwise(F.lit("duplicate"))
    )
    return c.select("lang", "line_no", "entry", "word", status.alias("status"))


def fits_broadcast(df: DataFrame, max_rows: int = DICTIONARY_BROADCAST_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows (one count; for word lists)."""
    return df.count() <= max_rows


def broadcast_checked(df: DataFrame, max_rows: int = DICTIONARY_BROADCAST_ROWS, small: bool | None = None) -> DataFrame:
    """Broadcast hint for ``df`` when it is known small (``small``) or counts at most ``max_rows``.

    Without the hint the planner picks a shuffle join.
    """
    if small is None:
        small = fits_broadcast(df, max_rows)
    return F.broadcast(df) if small else df


# ---------------------------------------------------------------- tokens


def with_clean_text(posts: DataFrame, mode: str = "span") -> DataFrame:
    return posts.withColumn("clean_text", clean_text("text", mode))


def tokenize(posts: DataFrame) -> DataFrame:
    """One row per token occurrence of ``clean_text`` with its 1-based position."""
    return posts.select(
        "source_day",
        "id",
        "user_id",
        "lang",
        "time_bucket",
        F.posexplode(split_tokens("clean_text")).alias("position", "token"),
    ).withColumn("position", (F.col("position") + 1).cast("int"))


def vocabulary(
    tokens: DataFrame, min_word_len: int = MIN_WORD_LEN, with_posts: bool = False, with_first_day: bool = False, by_day: bool = False
) -> DataFrame:
    """Distinct checkable ``(lang, token)``, of each day if ``by_day``, with occurrences and, if asked for, post counts and first archive day.

    Occurrences add up before the shuffle; distinct posts need every (token, post) pair in it.
    """
    counts = [F.count(F.lit(1)).alias("occurrences")]
    if with_posts:
        counts.append(F.count_distinct("source_day", "id").alias("n_posts"))
    if with_first_day:
        counts.append(F.min("source_day").alias("first_day"))
    return tokens.where(F.length("token") >= min_word_len).groupBy(*["source_day"] * by_day, "lang", "token").agg(*counts)


# ---------------------------------------------------------------- fuzzy join


def _partitions(df: DataFrame, n: int | None) -> int:
    if n:
        return n
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def fuzzy_candidates(
    vocab: DataFrame,
    dictionary: DataFrame,
    *,
    max_length_diff: int = MAX_LENGTH_DIFF,
    max_edit_dist: int = MAX_EDIT_DIST,
    partitions: int | None = None,
    broadcast_dictionary: bool | None = None,
) -> DataFrame:
    """``(lang, token, word, edit_distance)`` for every blocked pair within the limit.

    ``broadcast_dictionary``: True/False when the caller knows the dictionary's
    size class, None to count it here.
    """
    toks = (
        vocab.select("lang", "token")
        .repartition(_partitions(vocab, partitions), "lang", "token")
        .withColumn("_first", first_char("token"))
        .withColumn(
            "_len",
            F.explode(
                F.sequence(
                    F.length("token") - F.lit(max_length_diff),
                    F.length("token") + F.lit(max_length_diff),
                )
            ),
        )
    )
    words = dictionary.select(
        "lang", "word", first_char("word").alias("_first"), F.length("word").alias("_len")
    )
    keys = ["lang", "_first", "_len"]
    if broadcast_dictionary is None:
        broadcast_dictionary = fits_broadcast(dictionary)
    if broadcast_dictionary:
        words = F.broadcast(words)
    else:
        # A shuffle on a few hundred blocks would be uneven: each is split by its tokens' hashes.
        toks = toks.withColumn("_part", F.pmod(F.xxhash64("token"), F.lit(BLOCK_PARTS)))
        words = words.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(BLOCK_PARTS - 1).cast("long"))))
        keys.append("_part")
    dist = F.levenshtein("token", "word", max_edit_dist)
    return (
        toks.join(words, keys)
        .select("lang", "token", "word", dist.cast("bigint").alias("edit_distance"))
        .where(F.col("edit_distance") >= 0)
    )


def nearest_from_candidates(candidates: DataFrame) -> DataFrame:
    """Smallest distance per ``(lang, token)`` and every word reaching it, sorted.

    Candidates further away are dropped while ranking, so only the nearest are collected.
    """
    nearest = Window.partitionBy("lang", "token").orderBy("edit_distance")
    return (
        candidates.withColumn("_rank", F.rank().over(nearest))
        .where("_rank = 1")
        .groupBy("lang", "token")
        .agg(F.sort_array(F.collect_set("word")).alias("correct_words"), F.min("edit_distance").alias("edit_distance"))
        .select(F.col("token").alias("tweet_word"), "lang", "correct_words", "edit_distance")
    )


def nearest_spellings(
    vocab: DataFrame,
    dictionary: DataFrame,
    *,
    max_length_diff: int = MAX_LENGTH_DIFF,
    max_edit_dist: int = MAX_EDIT_DIST,
    partitions: int | None = None,
    broadcast_dictionary: bool | None = None,
) -> DataFrame:
    """Nearest dictionary spelling of each vocabulary token (tokens without one drop)."""
    if broadcast_dictionary is None:
        broadcast_dictionary = fits_broadcast(dictionary)
    exact_words = dictionary.select("lang", F.col("word").alias("token"), F.lit(True).alias("_exact"))
    exact_words = broadcast_checked(exact_words, small=broadcast_dictionary)
    marked = vocab.select("lang", "token").join(exact_words, ["lang", "token"], "left")
    exact = marked.where(F.col("_exact")).select(
        F.col("token").alias("tweet_word"),
        "lang",
        F.array("token").alias("correct_words"),
        F.lit(0).cast("bigint").alias("edit_distance"),
    )
    rest = marked.where(F.col("_exact").isNull()).select("lang", "token")
    fuzzy = nearest_from_candidates(
        fuzzy_candidates(
            rest,
            dictionary,
            max_length_diff=max_length_diff,
            max_edit_dist=max_edit_dist,
            partitions=partitions,
            broadcast_dictionary=broadcast_dictionary,
        )
    )
    return exact.unionByName(fuzzy)


# ---------------------------------------------------------------- scores


def token_verdicts(
    tokens: DataFrame,
    nearest: DataFrame,
    vocab: DataFrame,
    *,
    min_word_len: int = MIN_WORD_LEN,
    skew: dict | None = None,
) -> DataFrame:
    """Checked token occurrences with their nearest distance (salted on frequent words)."""
    checked = tokens.where(F.length("token") >= min_word_len)
    verdict = nearest.select("lang", F.col("tweet_word").alias("token"), "edit_distance")
    heavy = heavy_keys(vocab, ["lang", "token"], "occurrences", **(skew or {}))
    return salted_join(
        checked, verdict, ["lang", "token"], heavy, salt_cols=("source_day", "id", "position")
    )


def post_counts(verdicts: DataFrame) -> DataFrame:
    """``(source_day, id, num_words, num_mistakes)`` over checked occurrences."""
    return verdicts.groupBy("source_day", "id").agg(
        F.count(F.lit(1)).alias("num_words"),
        F.count_if(F.col("edit_distance") > 0).alias("num_mistakes"),
    )


def attach_scores(cohort_clean: DataFrame, counts: DataFrame) -> DataFrame:
    """Cohort rows with a checked token, with counts and ``mistake_ratio``."""
    return (
        cohort_clean.where(F.col("id").isNotNull())
        .join(counts, ["source_day", "id"])
        .select(
            F.col("id").alias("tweet_id"),
            "source_day",
            "user_id",
            "lang",
            "time_bucket",
            "ts",
            "hour",
            "clean_text",
            "num_words",
            "num_mistakes",
            (F.col("num_mistakes") / F.col("num_words")).alias("mistake_ratio"),
        )
    )


def daily_spellings(tokens: DataFrame, nearest: DataFrame, min_word_len: int = MIN_WORD_LEN) -> DataFrame:
    """Nearest spellings of the tokens seen each archive day."""
    seen = (
        tokens.where(F.length("token") >= min_word_len)
        .select("source_day", "lang", F.col("token").alias("tweet_word"))
        .distinct()
    )
    return seen.join(nearest, ["lang", "tweet_word"]).select(
        "source_day", "tweet_word", "lang", "correct_words", "edit_distance"
    )
