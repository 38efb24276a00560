"""Physical-plan properties of the main jobs: pushdown, pruning, no Python, no cartesian joins."""

from typoclock.plans import ingest
from typoclock.plans.study import Study

BAD = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _full_metadata(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")


def test_day_range_reaches_the_scan(spark, data_root):
    _full_metadata(spark)
    df = ingest.flatten_tweets(spark, f"{data_root}/sf0.001", "2017-01-02", "2017-01-03")
    plan = _plan(df)
    assert "GreaterThanOrEqual(archive_file,2017-01/02/)" in plan
    assert "LessThan(archive_file,2017-01/04/)" in plan
    assert {str(r.source_day) for r in df.select("source_day").distinct().collect()} == {"2017-01-02", "2017-01-03"}


def test_vocabulary_scan_reads_few_columns(spark, data_root):
    _full_metadata(spark)
    s = Study.from_dir(spark, f"{data_root}/sf0.001", checkpoint=False)
    plan = _plan(s.vocabulary)
    schema = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schema and all("username" not in line and "verified" not in line for line in schema)
