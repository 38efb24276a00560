"""The study as DataFrames, with every intermediate table exposed.

``Study`` wires the operators together for one set of parameters. Each
property is a DataFrame made when it is first asked for, so a job that asks
only for ``cohort`` plans only the cohort. Tables that several later steps read
are written and read back at that point (see ``materialize``); everything else
runs only when a result is asked for.
"""

from __future__ import annotations

import dataclasses
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from typoclock.operators import buckets, cohort, signed_rank, spelling
from typoclock.plans.matches import MatchStore
from typoclock.sources.storage import new_run_dir
from typoclock.sources.tweets import flatten_days, read_tweets


CLEAN_COLUMNS = ("source_day", "id", "user_id", "lang", "time_bucket", "ts", "hour", "clean_text")


@dataclasses.dataclass(frozen=True)
class StudyParams:
    """Parameters of the study; defaults are the study's own settings."""

    langs: tuple[str, ...] = cohort.DEFAULT_LANGS
    min_buckets: int = cohort.DEFAULT_MIN_BUCKETS
    min_word_len: int = spelling.MIN_WORD_LEN
    max_length_diff: int = spelling.MAX_LENGTH_DIFF
    max_edit_dist: int = spelling.MAX_EDIT_DIST
    mode: str = "span"
    first_day: object = None
    last_day: object = None
    match_partitions: int | None = None
    dictionary_broadcast_rows: int = spelling.DICTIONARY_BROADCAST_ROWS
    skew: dict | None = None

    def replace(self, **kw) -> StudyParams:
        return dataclasses.replace(self, **kw)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_word_entries(spark: SparkSession, data_dir: str, table: str = "word_entries") -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table)).select("lang", "line_no", "entry")


def languages(entries: DataFrame) -> tuple[str, ...]:
    """All languages that have a word list."""
    return tuple(sorted(r[0] for r in entries.select("lang").distinct().collect()))


class Study:
    """Lazy tables of one study run over ``records`` (tweets layout) and word entries."""

    def __init__(
        self,
        records: DataFrame,
        word_entries: DataFrame,
        params: StudyParams | None = None,
        dictionary: DataFrame | None = None,
        cohort: DataFrame | None = None,
        matches: MatchStore | None = None,
        checkpoint: bool = True,
        materialize: tuple[str, ...] = ("activity", "cohort", "dictionary", "vocabulary", "nearest", "scores"),
    ):
        self.records = records
        self.word_entries = word_entries
        self.params = params or StudyParams()
        self._dictionary = dictionary
        self._cohort = cohort
        self._matches = matches
        self._checkpoint = checkpoint
        self._materialize = set(materialize)
        self._run_dir: str | None = None

    def _cut(self, df: DataFrame, name: str) -> DataFrame:
        """Materialise a table that several later steps read, as Parquet in the shared folder.

        The table goes under the session's ``spark.checkpoint.dir``: it keeps
        plans short, gives the planner real sizes for join choices, and a lost
        executor recomputes only from here.
        """
        if not self._checkpoint or name not in self._materialize:
            return df
        if self._run_dir is None:
            self._run_dir = new_run_dir(self.spark, "study")
        path = f"{self._run_dir}/{name}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str, params: StudyParams | None = None, **kw) -> Study:
        records = read_tweets(spark, table_path(data_dir, "tweets"))
        return cls(records, read_word_entries(spark, data_dir), params, **kw)

    @property
    def spark(self) -> SparkSession:
        return self.records.sparkSession

    # -- cohort ---------------------------------------------------------------

    @cached_property
    def flat(self) -> DataFrame:
        p = self.params
        return flatten_days(self.records, p.first_day, p.last_day)

    @cached_property
    def timed(self) -> DataFrame:
        """Study-language posts with an offset, with local time columns."""
        return cohort.study_posts(self.flat, self.params.langs)

    @cached_property
    def activity(self) -> DataFrame:
        """Per user-day buckets and posts, materialised: one row per user-day, read by
        both the hot-key table and the join, which would otherwise each re-scan the posts."""
        return self._cut(cohort.user_day_activity(self.timed), "activity")

    @cached_property
    def cohort(self) -> DataFrame:
        if self._cohort is not None:
            return self._cohort
        return cohort.keep_active_users(
            self.timed, self.params.min_buckets, activity=self.activity, skew=self.params.skew
        )

    @cached_property
    def cohort_clean(self) -> DataFrame:
        # Only what tokens and scores read: the raw text and user fields stay behind.
        clean = spelling.with_clean_text(self.cohort, self.params.mode).select(*CLEAN_COLUMNS)
        return self._cut(clean, "cohort")

    # -- spelling -------------------------------------------------------------

    @cached_property
    def dictionary(self) -> DataFrame:
        if self._dictionary is not None:
            return self._dictionary
        return self._cut(spelling.prepare_dictionary(self.word_entries, self.params.mode), "dictionary")

    @cached_property
    def tokens(self) -> DataFrame:
        return spelling.tokenize(self.cohort_clean)

    @cached_property
    def vocabulary(self) -> DataFrame:
        days = self._matches is not None
        return self._cut(spelling.vocabulary(self.tokens, self.params.min_word_len, with_first_day=days), "vocabulary")

    @cached_property
    def dictionary_is_small(self) -> bool:
        """Broadcast decision for the dictionary, from a cheap count of its source rows.

        Cleaning and de-duplication only shrink the raw entries, so the raw
        count (answered from Parquet metadata) bounds the dictionary.
        """
        source = self.word_entries if self.word_entries is not None else self.dictionary
        return spelling.fits_broadcast(source, self.params.dictionary_broadcast_rows)

    def _match_kw(self) -> dict:
        p = self.params
        return dict(partitions=p.match_partitions, broadcast_dictionary=self.dictionary_is_small)

    def _limits(self) -> dict:
        return dict(max_length_diff=self.params.max_length_diff, max_edit_dist=self.params.max_edit_dist)

    @cached_property
    def candidates(self) -> DataFrame:
        return spelling.fuzzy_candidates(self.vocabulary, self.dictionary, **self._limits(), **self._match_kw())

    @cached_property
    def nearest(self) -> DataFrame:
        """Nearest spellings, through the lasting table of matched tokens if the study has one."""
        if self._matches is not None:
            return self._cut(self._matches.nearest(self.vocabulary, **self._match_kw()), "nearest")
        near = spelling.nearest_spellings(self.vocabulary, self.dictionary, **self._limits(), **self._match_kw())
        return self._cut(near, "nearest")

    @cached_property
    def verdicts(self) -> DataFrame:
        return spelling.token_verdicts(
            self.tokens,
            self.nearest,
            self.vocabulary,
            min_word_len=self.params.min_word_len,
            skew=self.params.skew,
        )

    @cached_property
    def scores(self) -> DataFrame:
        return self._cut(spelling.attach_scores(self.cohort_clean, spelling.post_counts(self.verdicts)), "scores")

    @cached_property
    def daily_spellings(self) -> DataFrame:
        return spelling.daily_spellings(self.tokens, self.nearest, self.params.min_word_len)

    # -- analysis -------------------------------------------------------------

    @cached_property
    def means(self) -> DataFrame:
        return buckets.bucket_means(self.scores)

    @cached_property
    def pairs(self) -> DataFrame:
        return buckets.paired_differences(self.means)

    @cached_property
    def test(self) -> DataFrame:
        return signed_rank.signed_rank_test(self.pairs, buckets.pair_frame(self.spark))


def analysis_from_scores(scores: DataFrame) -> DataFrame:
    """The six pooled tests from scored posts (stored or fresh)."""
    return analysis_from_means(buckets.bucket_means(scores))


def analysis_from_means(means: DataFrame) -> DataFrame:
    """The six pooled tests from user bucket means."""
    return signed_rank.signed_rank_test(buckets.paired_differences(means), buckets.pair_frame(means.sparkSession))


def order_pairs(test: DataFrame) -> DataFrame:
    """Test rows in the study's pair order."""
    order = F.array(*[F.lit(f"{a}|{b}") for a, b in buckets.BUCKET_PAIRS])
    key = F.array_position(order, F.concat_ws("|", "bucket_1", "bucket_2"))
    return test.orderBy(key)
