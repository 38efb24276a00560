"""A lasting table of matched tokens, so that every token is matched only once.

Most words of a new archive day have been seen before. The table keeps each token with its
nearest dictionary words, or with nothing where no word is near, and the first archive
day that has it. A new day joins its distinct tokens to the table and matches only the rest.

Rows are stored by language and by the word list they were matched with. When the list of
a language changes, its tokens are matched anew while those of all other languages stay.
Rows are only ever added; a token that turns up on an earlier day gets a further row,
and reading keeps one row per token. A stopped run may have added its tokens already, and
running it again finds them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typoclock.operators import spelling
from typoclock.sources.storage import new_run_dir, read_stored

MATCH_SCHEMA = "token string, first_day date, correct_words array<string>, edit_distance long, lang string, list string"
MATCH_COLUMNS = ("lang", "token", "first_day", "correct_words", "edit_distance")


def word_lists(dictionary: DataFrame, langs: Sequence[str], *limits: int) -> dict[str, str]:
    """An id for each language's word list and the match limits; equal lists have equal ids."""
    content = F.hex(F.xxhash64(F.bit_xor(F.xxhash64("word")), F.count(F.lit(1)), *map(F.lit, limits)))
    found = {r.lang: r.list for r in dictionary.groupBy("lang").agg(content.alias("list")).collect()}
    return {lang: found.get(lang, "none") for lang in langs}


class MatchStore:
    """Matched tokens of some languages at ``path``, for the given dictionary and limits."""

    def __init__(
        self,
        dictionary: DataFrame,
        path: str,
        langs: Sequence[str],
        max_length_diff: int = spelling.MAX_LENGTH_DIFF,
        max_edit_dist: int = spelling.MAX_EDIT_DIST,
    ):
        self.spark, self.path, self.dictionary = dictionary.sparkSession, path, dictionary
        self.limits = {"max_length_diff": max_length_diff, "max_edit_dist": max_edit_dist}
        self.lists = word_lists(dictionary, langs, max_length_diff, max_edit_dist)
        self._lists = self.spark.createDataFrame(list(self.lists.items()), "lang string, list string")

    def read(self) -> DataFrame:
        """One row per known token; ``correct_words`` and ``edit_distance`` are null where no word is near."""
        rows = read_stored(self.spark, self.path, MATCH_SCHEMA)
        if rows is None:
            rows = self.spark.createDataFrame([], MATCH_SCHEMA)
        return (
            rows.join(F.broadcast(self._lists), ["lang", "list"])
            .groupBy("lang", "token")
            .agg(*[f(c).alias(c) for f, c in ((F.min, "first_day"), (F.max, "correct_words"), (F.max, "edit_distance"))])
        )

    def add(self, vocabulary: DataFrame, **match_kw) -> DataFrame:
        """Match the tokens not known yet (``lang, token, first_day``) and keep them; returns the newly matched ones."""
        known = self.read().withColumnRenamed("first_day", "_known")
        tokens = f"{new_run_dir(self.spark, 'matching')}/tokens"
        vocabulary.select("lang", "token", "first_day").join(known, ["lang", "token"], "left").write.parquet(tokens)
        tokens = self.spark.read.parquet(tokens)
        new = tokens.where("_known is null").select("lang", "token", "first_day")
        near = spelling.nearest_spellings(new, self.dictionary, **self.limits, **match_kw).withColumnRenamed("tweet_word", "token")
        earlier = tokens.where("first_day < _known").select(*MATCH_COLUMNS)
        rows = new.join(near, ["lang", "token"], "left").select(*MATCH_COLUMNS).unionByName(earlier)
        rows.join(F.broadcast(self._lists), "lang").write.mode("append").partitionBy("lang", "list").parquet(self.path)
        return new

    def nearest(self, vocabulary: DataFrame, **match_kw) -> DataFrame:
        """Nearest spellings of the vocabulary's tokens, matching only those never seen before."""
        self.add(vocabulary, **match_kw)
        known = self.read().where("edit_distance is not null")
        return known.join(vocabulary.select("lang", "token"), ["lang", "token"]).select(
            F.col("token").alias("tweet_word"), "lang", "correct_words", "edit_distance"
        )
