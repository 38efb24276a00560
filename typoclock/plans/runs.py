"""The multi-day study with stored outputs: daily runs, resume, read-back, report.

Layout of an output folder::

    dictionary/          cleaned word lists, prepared once and reused by every day
    cohort/              study cohort by source_day (cuts the lineage of a day)
    scores/              scored posts by source_day
    spellings/           daily nearest spellings by source_day
    matches/             every token matched so far, by language and word list
    stage_counts/        per-day row counts by source_day; written last, so a day
                         with a row here is complete
    stage_counts_csv/    the counts of all days as one CSV file with a header

A day is processed from its own rows only and written to its own partition
folders, so re-running a day replaces exactly that day, also when nothing is left. A stop in the middle
of a day leaves no ``stage_counts`` row for it; a resumed run rewrites that day
as a whole and skips completed days.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from typoclock.plans.matches import MatchStore
from typoclock.plans.study import (
    Study,
    StudyParams,
    analysis_from_scores,
    languages,
    order_pairs,
    read_word_entries,
    table_path,
)
from typoclock.plans.text import store_dictionary
from typoclock.sources import archive
from typoclock.sources.storage import (
    as_date,
    new_run_dir,
    read_days,
    read_stored,
    stored_days,
    write_day,
    write_days,
    write_single_csv,
)
from typoclock.sources.tweets import archive_day, day_range_filter, flatten_days, of_days, read_tweets

from typoclock.operators.spelling import SCORE_COLUMNS, SCORE_SCHEMA

STAGE_COUNTS = "source_day date, prefilter long, postfilter long, processed long"
DAY_STEPS = ("cohort", "scores", "spellings", "stage_counts")


def days_present(records: DataFrame, first_day=None, last_day=None) -> list:
    """Archive days present in ``records`` within the range (a short list of dates)."""
    pred = day_range_filter(first_day, last_day)
    r = records if pred is None else records.where(pred)
    days = r.select(archive_day("archive_file").alias("d")).where(F.col("d").isNotNull()).distinct()
    return sorted(row[0] for row in days.collect())


def prepared_dictionary(spark: SparkSession, entries: DataFrame, out_dir: str, mode: str) -> DataFrame:
    """The stored dictionary of these entries and this cleaning mode, prepared if it is not there yet."""
    content = entries.agg(F.bit_xor(F.xxhash64("lang", "line_no", "entry"))).first()[0] or 0
    path = f"{out_dir}/dictionary/{mode}-{content & (2**64 - 1):016x}"
    found = read_stored(spark, path)
    return store_dictionary(entries, path, mode) if found is None else found


def match_store(dictionary: DataFrame, out_dir: str, params: StudyParams) -> MatchStore:
    """The study's lasting table of matched tokens."""
    return MatchStore(dictionary, f"{out_dir}/matches", params.langs, params.max_length_diff, params.max_edit_dist)


def run_day(records: DataFrame, dictionary: DataFrame, day, out_dir: str, params=None, steps=DAY_STEPS) -> DataFrame:
    """Process one archive day end to end and store its outputs; return its stored scores."""
    return run_days(records, dictionary, [day], out_dir, params, steps)


def run_days(
    records: DataFrame,
    dictionary: DataFrame,
    days: Sequence,
    out_dir: str,
    params: StudyParams | None = None,
    steps: Sequence[str] = DAY_STEPS,
) -> DataFrame:
    """Process some archive days together and store their outputs by day; return their stored scores.

    ``steps`` selects which outputs to write (all by default, stage counts last).
    """
    spark = records.sparkSession
    days = sorted({as_date(d) for d in days})
    params = (params or StudyParams()).replace(first_day=days[0], last_day=days[-1])
    records = records.where(of_days(days))
    fresh = Study(records, None, params, dictionary=dictionary, materialize=("activity",))
    for day in set(days) & set(stored_days(spark, f"{out_dir}/stage_counts")):
        # The day is not complete again before its new counts are written.
        write_day(spark.createDataFrame([], STAGE_COUNTS), f"{out_dir}/stage_counts", day)
    if "cohort" in steps:
        write_days(fresh.cohort, f"{out_dir}/cohort", days)
    cohort = read_days(spark, f"{out_dir}/cohort", days)
    if cohort is None:
        cohort = fresh.cohort
    # Vocabulary, scores and spellings all read the cleaned texts, so those are materialised as well.
    study = Study(
        records,
        None,
        params,
        dictionary=dictionary,
        cohort=cohort,
        matches=match_store(dictionary, out_dir, params),
        materialize=("cohort", "vocabulary", "nearest"),
    )
    if "scores" in steps:
        write_days(study.scores, f"{out_dir}/scores", days)
    if "spellings" in steps:
        write_days(study.daily_spellings, f"{out_dir}/spellings", days)
    scores = read_days(spark, f"{out_dir}/scores", days, SCORE_SCHEMA)
    if "stage_counts" in steps:
        every = spark.createDataFrame([(d,) for d in days], "source_day date")
        write_days(count_stages(study.flat, cohort, scores, every), f"{out_dir}/stage_counts", days)
    return scores.select(*SCORE_COLUMNS)


def run_study(
    spark: SparkSession,
    tweets_path: str,
    word_entries_path: str,
    out_dir: str,
    first_day=None,
    last_day=None,
    params: StudyParams | None = None,
    resume: bool = True,
) -> DataFrame:
    """The whole study over a day range, stored under ``out_dir``; returns the six test rows.

    Completed days (those with stored stage counts) are skipped when ``resume``.
    """
    entries = spark.read.parquet(word_entries_path).select("lang", "line_no", "entry")
    return run_records(read_tweets(spark, tweets_path), entries, out_dir, first_day, last_day, params, resume)


def run_records(
    records: DataFrame,
    entries: DataFrame,
    out_dir: str,
    first_day=None,
    last_day=None,
    params: StudyParams | None = None,
    resume: bool = True,
    days_at_once: int = 7,
) -> DataFrame:
    """:func:`run_study` over records and word-list entries from any source.

    ``days_at_once`` days are processed together: more of them take fewer, larger jobs,
    and a stop costs as many days.

    Raw archive files come in through :func:`run_raw_study`, text word lists through
    :func:`typoclock.sources.wordlists.read_word_list_text`.
    """
    spark = records.sparkSession
    params = params or StudyParams()
    dictionary = prepared_dictionary(spark, entries, out_dir, params.mode)
    days = days_present(records, first_day, last_day)
    done = set(stored_days(spark, f"{out_dir}/stage_counts")) if resume else set()
    left = [day for day in days if day not in done]
    for k in range(0, len(left), days_at_once):
        run_days(records, dictionary, left[k : k + days_at_once], out_dir, params)
    counts = read_days(spark, f"{out_dir}/stage_counts", days, STAGE_COUNTS)
    write_single_csv(counts.orderBy("source_day"), f"{out_dir}/stage_counts_csv")
    return order_pairs(analysis_from_scores(read_days(spark, f"{out_dir}/scores", days, SCORE_SCHEMA)))


def update_word_lists(
    records: DataFrame, entries: DataFrame, out_dir: str, params: StudyParams | None = None, days_at_once: int = 31
) -> DataFrame:
    """Bring a stored study up to date with these word lists and return its scored posts.

    The study then covers all languages of ``entries``. Days are processed again if they
    have posts in a language whose list is new, changed or gone, as only these can change
    the cohort or the scores, and only tokens of such languages are matched again. The
    lists are noted at the end, so a stopped update starts over and ends the same.
    """
    spark = records.sparkSession
    params = (params or StudyParams()).replace(langs=languages(entries))
    dictionary = prepared_dictionary(spark, entries, out_dir, params.mode)
    now = match_store(dictionary, out_dir, params).lists
    noted = read_stored(spark, f"{out_dir}/word_lists", "lang string, list string")
    before = {} if noted is None else dict(map(tuple, noted.collect()))
    changed = [lang for lang in {*now, *before} if now.get(lang) != before.get(lang)]
    days = days_present(records.where(F.col("lang").isin(changed))) if changed else []
    for k in range(0, len(days), days_at_once):
        run_days(records, dictionary, days[k : k + days_at_once], out_dir, params)
    spark.createDataFrame(list(now.items()), "lang string, list string").write.mode("overwrite").parquet(f"{out_dir}/word_lists")
    return read_days(spark, f"{out_dir}/scores", None, SCORE_SCHEMA).select(*SCORE_COLUMNS)


def run_raw_study(lines: DataFrame, entries: DataFrame, out_dir: str, params: StudyParams | None = None) -> DataFrame:
    """The whole study from raw archive lines; stores every output and the six tests, returns the scored posts.

    Malformed lines go to ``out_dir/quarantine`` and never stop the run.
    """
    spark = lines.sparkSession
    archive.malformed_lines(lines).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    archive.records_from_lines(lines).write.mode("overwrite").parquet(f"{out_dir}/records")
    tests = run_records(spark.read.parquet(f"{out_dir}/records"), entries, out_dir, params=params)
    tests.write.mode("overwrite").parquet(f"{out_dir}/tests")
    return read_days(spark, f"{out_dir}/scores", None, SCORE_SCHEMA).select(*SCORE_COLUMNS)


def compare_stored_buckets(spark: SparkSession, out_dir: str, days: Iterable | None = None) -> DataFrame:
    """The six tests over stored daily scores of ``days`` (each day read once)."""
    scores = read_days(spark, f"{out_dir}/scores", None if days is None else set(days), SCORE_SCHEMA)
    return order_pairs(analysis_from_scores(scores))


# ---------------------------------------------------------------- jobs over a data folder


def _run(spark: SparkSession, data_dir: str, label: str, params: StudyParams | None = None, **kw) -> str:
    out = new_run_dir(spark, label)
    run_study(
        spark, table_path(data_dir, "tweets"), table_path(data_dir, "word_entries"), out, params=params, **kw
    )
    return out


def spelling_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stored multi-day study and return its six test rows."""
    out = new_run_dir(spark, "study")
    return run_study(spark, table_path(data_dir, "tweets"), table_path(data_dir, "word_entries"), out)


def raw_archive_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored posts of a study that starts from raw archive lines."""
    lines = archive.read_archive_lines(spark, table_path(data_dir, "archive_lines"))
    return run_raw_study(lines, read_word_entries(spark, data_dir), new_run_dir(spark, "raw-study"))


def daily_study_run(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    """Process one archive day (default: the first present) and return its stored scores; no rows without any day."""
    records = read_tweets(spark, table_path(data_dir, "tweets"))
    if day is None:
        if not (days := days_present(records)):
            return spark.createDataFrame([], SCORE_SCHEMA).select(*SCORE_COLUMNS)
        day = days[0]
    out = new_run_dir(spark, "day")
    dictionary = prepared_dictionary(spark, read_word_entries(spark, data_dir), out, "span")
    return run_day(records, dictionary, day, out)


def study_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run part of the study, stop inside a day, resume; return the stored scores.

    The first run covers the first half of the days; the next day is left half
    written (scores only, no stage counts), as after a stop; the resumed run then
    completes every day.
    """
    records = read_tweets(spark, table_path(data_dir, "tweets"))
    days = days_present(records)
    out = new_run_dir(spark, "resume")
    half = max(1, len(days) // 2)
    if days:
        run_study(spark, table_path(data_dir, "tweets"), table_path(data_dir, "word_entries"), out,
                  first_day=days[0], last_day=days[half - 1])
    if half < len(days):
        dictionary = prepared_dictionary(spark, read_word_entries(spark, data_dir), out, "span")
        run_day(records, dictionary, days[half], out, steps=("cohort", "scores"))
    run_study(spark, table_path(data_dir, "tweets"), table_path(data_dir, "word_entries"), out)
    return read_days(spark, f"{out}/scores", None, SCORE_SCHEMA).select(*SCORE_COLUMNS)


def stored_scores_readback(spark: SparkSession, data_dir: str, days: Iterable | None = None) -> DataFrame:
    """Stored daily scores read back for ``days`` (default all), reading only those partitions."""
    out = _run(spark, data_dir, "readback")
    return read_days(spark, f"{out}/scores", days, SCORE_SCHEMA).select(*SCORE_COLUMNS)


def bucket_comparison(spark: SparkSession, data_dir: str, days: Iterable | None = None) -> DataFrame:
    """The six tests over stored daily scores of the listed days (default all)."""
    out = _run(spark, data_dir, "compare")
    return compare_stored_buckets(spark, out, days)


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per archive day: all records, cohort rows and scored rows; also written as one CSV."""
    counts = stage_count_table(Study.from_dir(spark, data_dir))
    write_single_csv(counts.orderBy("source_day"), f"{new_run_dir(spark, 'counts')}/stage_counts_csv")
    return counts


def stage_count_table(s: Study) -> DataFrame:
    """Per archive day: records, cohort rows and scored rows of a study (0 where none)."""
    return count_stages(s.flat, s.cohort, s.scores)


def count_stages(flat: DataFrame, cohort: DataFrame, scores: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Rows per day in three tables, for the days of the first one or for ``days``."""
    tables = {"prefilter": flat, "postfilter": cohort, "processed": scores}
    counts = [t.groupBy("source_day").agg(F.count(F.lit(1)).alias(name)) for name, t in tables.items()]
    out = counts.pop(0) if days is None else days
    for count in counts:
        out = out.join(count, "source_day", "left")
    return out.select("source_day", *[F.coalesce(name, F.lit(0)).alias(name) for name in tables])


def language_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored posts of a stored study after word lists for further languages were added to it."""
    records, out = read_tweets(spark, table_path(data_dir, "month_posts")), new_run_dir(spark, "backfill")
    first = read_word_entries(spark, data_dir)
    update_word_lists(records, first, out)
    return update_word_lists(records, first.unionByName(read_word_entries(spark, data_dir, "more_word_entries")), out)


def token_match_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """All tokens that a stored study matched, each once over all its days, with their first day."""
    records, out = read_tweets(spark, table_path(data_dir, "month_posts")), new_run_dir(spark, "match-store")
    entries = read_word_entries(spark, data_dir)
    run_records(records, entries, out, days_at_once=7)
    return match_store(prepared_dictionary(spark, entries, out, "span"), out, StudyParams()).read()
