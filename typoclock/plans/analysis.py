"""Jobs that compare local time buckets: means, pairs, signed ranks and tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from typoclock.functions.timeofday import PAIR_ORDER
from typoclock.operators import buckets, signed_rank
from typoclock.operators.author_effects import author_effects
from typoclock.operators.effect_size import effect_sizes
from typoclock.plans.study import Study, StudyParams, languages, order_pairs, read_word_entries, table_path
from typoclock.sources.tweets import read_linked_tweets

WEEKDAYS = ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")


def user_bucket_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean mistake ratio per user, archive day and bucket."""
    return Study.from_dir(spark, data_dir).means


def bucket_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with a mean and the mean of their means, per day and bucket."""
    return buckets.bucket_summary(Study.from_dir(spark, data_dir).means)


def bucket_overall_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of user means per bucket over all days (the bar-chart figures)."""
    return buckets.bucket_summary(
        Study.from_dir(spark, data_dir).means, keys=("time_bucket",), count_name="n_user_days"
    )


def user_bucket_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user-day, the four bucket means side by side."""
    return buckets.wide_means(Study.from_dir(spark, data_dir).means)


def language_bucket_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of per-user bucket means split by post language."""
    scores = Study.from_dir(spark, data_dir).scores
    per_user = buckets.bucket_means(scores, extra_keys=("lang",))
    return buckets.bucket_summary(per_user, keys=("source_day", "lang", "time_bucket"))


def hourly_mistake_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts, users, mean ratio and mistakes per word by language and local hour."""
    scores = Study.from_dir(spark, data_dir).scores
    return scores.groupBy("lang", "hour").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count_distinct("user_id").alias("n_users"),
        F.avg("mistake_ratio").alias("mean_ratio"),
        (F.sum("num_mistakes") / F.sum("num_words")).alias("mistakes_per_word"),
    )


def paired_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each bucket pair, the two means of each user-day having both, and their difference."""
    return Study.from_dir(spark, data_dir).pairs


def signed_rank_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed mid-ranks of the non-zero paired differences within each bucket pair."""
    s = Study.from_dir(spark, data_dir)
    return signed_rank.signed_ranks(s.pairs, skew=s.params.skew)


def signed_rank_test(spark: SparkSession, data_dir: str, params: StudyParams | None = None) -> DataFrame:
    """Six one-sided signed-rank tests, one per bucket pair, pooled over days."""
    return order_pairs(Study.from_dir(spark, data_dir, params).test)


def bucket_effect_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far apart each two buckets are: estimate and 95% interval of the difference in mistake ratio."""
    return order_pairs(effect_sizes(Study.from_dir(spark, data_dir).pairs, buckets.pair_frame(spark)))


def verified_bucket_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six tests run separately for verified and other authors.

    An author is verified on a day if any of their cohort posts that day says so.
    """
    s = Study.from_dir(spark, data_dir)
    flag = s.cohort.groupBy("source_day", "user_id").agg(F.coalesce(F.bool_or("verified"), F.lit(False)).alias("verified"))
    pairs = s.pairs.join(flag, ["source_day", "user_id"])
    groups = spark.range(1).select(F.explode(F.array(F.lit(True), F.lit(False))).alias("verified"))
    return signed_rank.signed_rank_test(pairs, buckets.with_all_pairs(groups), groups=("verified", *signed_rank.PAIR_KEYS))


def weekday_time_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """How weekday and time of day each shift an author's mistake ratio, over several weeks and languages.

    Copied posts are left out, as their spelling is not the author's own.
    """
    entries = read_word_entries(spark, data_dir).unionByName(read_word_entries(spark, data_dir, "more_word_entries"))
    records = read_linked_tweets(spark, table_path(data_dir, "month_posts")).where("retweet_of is null")
    means = Study(records, entries, StudyParams(langs=languages(entries))).means
    day = F.element_at(F.array(*map(F.lit, WEEKDAYS)), F.weekday("source_day") + 1)
    rows = means.select("user_id", "avg_mistake_ratio", day.alias("weekday"), F.col("time_bucket").alias("bucket"))
    return author_effects(rows, "avg_mistake_ratio", {"weekday": WEEKDAYS, "bucket": PAIR_ORDER})


def pair_sign_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive, negative and zero differences per bucket pair."""
    return signed_rank.sign_counts(Study.from_dir(spark, data_dir).pairs, buckets.pair_frame(spark))


def per_day_signed_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six tests run separately for each archive day."""
    pairs = Study.from_dir(spark, data_dir).pairs
    grid = buckets.with_all_pairs(pairs.select("source_day").distinct())
    return signed_rank.signed_rank_test(pairs, grid, groups=("source_day", "bucket_1", "bucket_2"))


def per_language_signed_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six tests run separately for each post language.

    Means are taken per (user-day, language, bucket) and paired within a
    user-day and language, so each language's test uses only its own
    dictionary's verdicts.
    """
    scores = Study.from_dir(spark, data_dir).scores
    means = buckets.bucket_means(scores, extra_keys=("lang",))
    pairs = buckets.paired_differences(means, extra_keys=("lang",))
    grid = buckets.with_all_pairs(pairs.select("lang").distinct())
    return signed_rank.signed_rank_test(pairs, grid, groups=("lang", "bucket_1", "bucket_2"))


def signed_rank_null_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact null distribution of W+ for the pairs small enough for the exact p-value."""
    return signed_rank.null_distribution(Study.from_dir(spark, data_dir).pairs)


def spelling_study_test(spark: SparkSession, data_dir: str, params: StudyParams | None = None) -> DataFrame:
    """The whole study as one plan, from records to the six test rows (no storage)."""
    return order_pairs(Study.from_dir(spark, data_dir, params).test)


def token_mode_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole study with token-mode cleaning of posts and word lists."""
    return spelling_study_test(spark, data_dir, StudyParams(mode="token"))


def activity_threshold_sweep(spark: SparkSession, data_dir: str, thresholds=(1, 2, 3, 4)) -> DataFrame:
    """Sample sizes for each activity threshold: cohort, scores, user means, pairs.

    One study at the lowest threshold holds the rows of all others: a row counts for
    every threshold that its user-day reaches.
    """
    s = Study.from_dir(spark, data_dir, StudyParams(min_buckets=min(thresholds)))
    active = s.activity.select("source_day", "user_id", "n_buckets")
    out = spark.range(1).select(F.explode(F.array(*[F.lit(k) for k in thresholds])).alias("min_buckets"))
    for name, table in (("n_cohort", s.cohort), ("n_scored", s.scores), ("n_user_means", s.means), ("n_pairs", s.pairs)):
        per_day = table.groupBy("source_day", "user_id").agg(F.count(F.lit(1)).alias("n")).join(active, ["source_day", "user_id"])
        sums = per_day.agg(*[F.sum(F.when(F.col("n_buckets") >= k, F.col("n")).otherwise(0)).alias(str(k)) for k in thresholds])
        counts = sums.select(F.explode(F.array(*[F.struct(F.lit(k).alias("min_buckets"), F.coalesce(F.col(str(k)), F.lit(0)).alias(name)) for k in thresholds])).alias("_c"))
        out = out.join(F.broadcast(counts.select("_c.*")), "min_buckets")
    return out


def user_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort user-day: posts, buckets, scored posts, scored buckets, mean ratio."""
    s = Study.from_dir(spark, data_dir)
    cohort_side = s.cohort.groupBy("source_day", "user_id").agg(
        F.count(F.lit(1)).alias("n_posts"), F.max("time_window_count").alias("n_buckets")
    )
    scored_side = s.scores.groupBy("source_day", "user_id").agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.count_distinct("time_bucket").cast("int").alias("n_scored_buckets"),
        F.avg("mistake_ratio").alias("mean_ratio"),
    )
    return cohort_side.join(scored_side, ["source_day", "user_id"], "left").select(
        "source_day",
        "user_id",
        "n_posts",
        "n_buckets",
        F.coalesce("n_scored", F.lit(0)).alias("n_scored"),
        F.coalesce("n_scored_buckets", F.lit(0)).cast("int").alias("n_scored_buckets"),
        "mean_ratio",
    )
