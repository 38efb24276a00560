"""A lasting table of posts from which deleted ones are removed again.

Posts are stored by archive day. Delete notices name posts that must go, with every copy
and every retweet of them, whatever day they are stored under. A purge first finds out
how many rows each day loses, reading three columns only, and then rewrites just the days
that lose some. A rewritten day replaces the old one when its write job commits, so a stop
leaves every day either as it was or purged, and the purge can simply run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from typoclock.operators.skew import heavy_keys, salted_join
from typoclock.plans.study import table_path
from typoclock.sources.storage import DAY, new_run_dir, read_stored, write_by_day, write_day
from typoclock.sources.tweets import POST_COLUMNS, flatten, read_linked_tweets

STORED_COLUMNS = (*POST_COLUMNS, "retweet_of", "source_day", "archive_file")
STORED_SCHEMA = (
    "id long, text string, lang string, user_lang string, user_id long, username string, verified boolean, "
    "timestamp_ms string, time_zone string, utc_offset long, retweet_of long, archive_file string, source_day date"
)


def read_posts(spark: SparkSession, path: str) -> DataFrame:
    """The stored posts; an empty table when nothing was stored."""
    found = read_stored(spark, path, STORED_SCHEMA)
    return (spark.createDataFrame([], STORED_SCHEMA) if found is None else found).select(*STORED_COLUMNS)


def store_posts(records: DataFrame, path: str) -> None:
    """Store every record that has an id under its archive day, replacing the days present."""
    posts = flatten(records, "retweet_of").where("id is not null").select(*STORED_COLUMNS)
    write_by_day(posts.hint("rebalance", DAY), path)


def without_deleted(posts: DataFrame, deleted: DataFrame, skew: dict | None = None) -> DataFrame:
    """Posts that neither are nor copy one of ``deleted`` (a column ``deleted_id``).

    A post can be copied so often that its copies make up much of the table, so the
    copies of such posts are spread over several tasks.
    """
    names = deleted.where("deleted_id is not null").select(F.col("deleted_id").alias("_origin"), F.lit(True).alias("_gone")).distinct()
    copies = posts.where("retweet_of is not null").groupBy(F.col("retweet_of").alias("_origin")).agg(F.count(F.lit(1)).alias("n"))
    heavy = heavy_keys(copies, ["_origin"], "n", **(skew or {}))
    rows = posts.withColumn("_origin", F.coalesce("retweet_of", "id"))
    left = salted_join(rows, names, ["_origin"], heavy, ["id"], "left").where("_gone is null").select(*posts.columns)
    return left.join(names.select(F.col("_origin").alias("id")), "id", "left_anti").select(*posts.columns)


def purge_posts(spark: SparkSession, path: str, deleted: DataFrame, skew: dict | None = None) -> DataFrame:
    """Remove deleted posts and their retweets from the table at ``path``.

    Returns ``source_day``, ``n_before`` and ``n_removed`` for the days that lost rows; only
    their files are replaced. Applying the same notices again removes nothing.
    """
    stored = read_posts(spark, path)
    keys = stored.select("id", "retweet_of", DAY)
    count = lambda rows, name: rows.groupBy(DAY).agg(F.count(F.lit(1)).alias(name))
    left = count(without_deleted(keys, deleted, skew), "n_left").withColumnRenamed(DAY, "_day")
    days = count(keys, "n_before").join(left, F.col(DAY).eqNullSafe(F.col("_day")), "left")
    lost = days.select(DAY, "n_before", (F.col("n_before") - F.coalesce("n_left", F.lit(0))).alias("n_removed")).where("n_removed > 0").collect()
    if some := [r[DAY] for r in lost if r.n_removed < r.n_before]:
        chosen = stored.where(F.col(DAY).isin([d for d in some if d]) | (F.col(DAY).isNull() if None in some else F.lit(False)))
        write_by_day(without_deleted(chosen, deleted, skew).hint("rebalance", DAY), path)
    for row in lost:
        if row.n_removed == row.n_before:
            write_day(spark.createDataFrame([], STORED_SCHEMA), path, row[DAY])
    return spark.createDataFrame(lost, "source_day date, n_before long, n_removed long")


def deleted_post_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts left in a stored archive after its delete notices were honoured; removals per day are stored beside them."""
    records = read_linked_tweets(spark, table_path(data_dir, "month_posts"))
    out = new_run_dir(spark, "retention")
    store_posts(records, f"{out}/posts")
    purge_posts(spark, f"{out}/posts", records.select("deleted_id")).write.parquet(f"{out}/removed")
    return read_posts(spark, f"{out}/posts")
