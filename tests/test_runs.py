"""Days without scored posts, and re-runs that leave nothing."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from typoclock.plans import runs
from typoclock.sources.storage import new_run_dir, read_days, stored_days
from typoclock.sources.tweets import RECORD_SCHEMA

DAY = dt.date(2017, 1, 1)
FILE = "2017-01/01/00/00.json.bz2"


def _records(spark, hours):
    """Invented posts of one author at the given hours."""
    user = (7, "en", "A", False, "Z", 0)
    start = 1483228800000
    rows = [(h + 1, "hello wrold", "en", str(start + h * 3_600_000), user, FILE) for h in hours]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


@pytest.fixture()
def dictionary(spark):
    return spark.createDataFrame([("en", "hello"), ("en", "world")], "lang string, word string")


def test_day_without_cohort_gives_an_empty_table(spark, dictionary):
    out = os.path.join(tempfile.mkdtemp(), "study")
    assert runs.run_day(_records(spark, []), dictionary, DAY, out).count() == 0
    assert runs.run_day(_records(spark, [1]), dictionary, DAY, out).count() == 0
    assert stored_days(spark, f"{out}/stage_counts") == [DAY]


def test_rerun_leaves_nothing_of_the_earlier_run(spark, dictionary):
    out = os.path.join(tempfile.mkdtemp(), "study")
    assert runs.run_day(_records(spark, [1, 8]), dictionary, DAY, out).count() == 2
    assert runs.run_day(_records(spark, [1]), dictionary, DAY, out).count() == 0
    for table in ("cohort", "scores", "spellings"):
        assert read_days(spark, f"{out}/{table}").count() == 0


def test_stopped_rerun_is_not_complete(spark, dictionary):
    out = os.path.join(tempfile.mkdtemp(), "study")
    runs.run_day(_records(spark, [1, 8]), dictionary, DAY, out)
    runs.run_day(_records(spark, [1, 8]), dictionary, DAY, out, steps=("cohort",))
    assert stored_days(spark, f"{out}/stage_counts") == []


def test_days_are_processed_together(spark, monkeypatch):
    """A study over some days runs its steps once, not once a day, and stores every day."""
    seen, run_days = [], runs.run_days
    monkeypatch.setattr(runs, "run_days", lambda r, d, days, *a: seen.append(list(days)) or run_days(r, d, days, *a))
    second = _records(spark, [1, 8]).withColumn("archive_file", F.regexp_replace("archive_file", "^.{10}", "2017-01/05"))
    records = _records(spark, [1, 8]).unionByName(second)
    out = new_run_dir(spark, "test-together")
    runs.run_records(records, spark.createDataFrame([("en", 1, "hello")], "lang string, line_no int, entry string"), out)
    assert [len(days) for days in seen] == [2]
    assert sorted(r["count"] for r in read_days(spark, f"{out}/scores").groupBy("source_day").count().collect()) == [2, 2]
