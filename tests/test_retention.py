"""Removing deleted posts from a stored table, on made-up posts."""

import datetime as dt
import glob
import os
import tempfile

from typoclock.plans import retention
from typoclock.sources.tweets import LINKED_RECORD_SCHEMA

FILES = [f"2017-01/0{d}/00/00.json.bz2" for d in range(1, 6)] + ["elsewhere"]


def _post(id_, day, retweet_of=None, deleted_id=None):
    return (id_, None if deleted_id else f"text {id_}", "en", "0", None, FILES[day], None, retweet_of, deleted_id)


POSTS = [
    *[_post(1, 0), _post(1, 0), _post(1, 1), _post(2, 0, 1), _post(3, 0, 2)],  # 3 copies a copy of 1
    *[_post(4, 1), _post(5, 2), _post(6, 2, 4)],
    *[_post(7, 3), _post(8, 3, 7), _post(9, 4), _post(10, 5), _post(11, 5, 1)],
    *[_post(None, 4, deleted_id=d) for d in (1, 1, 7, 999)],
]


def _files(path, day):
    return sorted(glob.glob(f"{path}/source_day={day}/*.parquet"))


def test_only_days_that_lose_rows_are_rewritten(spark):
    path = os.path.join(tempfile.mkdtemp(), "posts")
    records = spark.createDataFrame(POSTS, LINKED_RECORD_SCHEMA)
    retention.store_posts(records, path)
    untouched = {day: _files(path, day) for day in ("2017-01-03", "2017-01-05")}
    assert all(untouched.values())
    # A threshold of two rows puts the copies of post 1 on several tasks.
    skew = {"min_hot_rows": 2, "rows_per_split": 1}
    removed = {r.source_day: (r.n_before, r.n_removed) for r in retention.purge_posts(spark, path, records, skew).collect()}
    day = lambda d: dt.date(2017, 1, d)
    assert removed == {day(1): (4, 3), day(2): (2, 1), day(4): (2, 2), None: (2, 1)}
    left = retention.read_posts(spark, path)
    assert sorted(r.id for r in left.collect()) == [3, 4, 5, 6, 9, 10]
    assert {d: _files(path, d) for d in untouched} == untouched
    before = glob.glob(f"{path}/**/*.parquet", recursive=True)
    assert retention.purge_posts(spark, path, records, skew).count() == 0
    assert glob.glob(f"{path}/**/*.parquet", recursive=True) == before


def test_empty_store_and_no_notices(spark):
    path = os.path.join(tempfile.mkdtemp(), "posts")
    none = spark.createDataFrame([], LINKED_RECORD_SCHEMA)
    assert retention.purge_posts(spark, path, none).count() == 0
    retention.store_posts(none, path)
    assert retention.read_posts(spark, path).columns == list(retention.STORED_COLUMNS)
    retention.store_posts(spark.createDataFrame(POSTS, LINKED_RECORD_SCHEMA), path)
    assert retention.purge_posts(spark, path, none).count() == 0 and retention.read_posts(spark, path).count() == 13


def test_purge_equals_plain_filter(spark, data_root):
    import duckdb

    data = f"{data_root}/sf0.001"
    got = retention.deleted_post_purge(spark, data).select("id", "retweet_of", "archive_file").collect()
    want = duckdb.sql(f"""
        WITH p AS (SELECT * FROM '{data}/month_posts.parquet'), gone AS (SELECT DISTINCT deleted_id FROM p WHERE deleted_id IS NOT NULL)
        SELECT id, retweet_of, archive_file FROM p
        WHERE id IS NOT NULL AND id NOT IN (FROM gone) AND (retweet_of IS NULL OR retweet_of NOT IN (FROM gone))""").fetchall()
    key = lambda row: tuple(map(str, row))
    assert sorted(map(key, got)) == sorted(map(key, want))
