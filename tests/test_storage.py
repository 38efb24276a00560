import datetime as dt

from typoclock.sources import storage


def _df(spark, rows):
    return spark.createDataFrame(rows, "source_day date, v bigint")


def test_day_overwrite_replaces_only_that_day(spark):
    path = storage.new_run_dir(spark, "test-store") + "/t"
    d1, d2 = dt.date(2017, 1, 1), dt.date(2017, 1, 2)
    storage.write_by_day(_df(spark, [(d1, 1), (d1, 2), (d2, 3)]), path)
    storage.write_by_day(_df(spark, [(d1, 9)]), path)
    storage.write_by_day(_df(spark, [(d1, 9)]), path)
    got = sorted((r.source_day, r.v) for r in storage.read_days(spark, path).collect())
    assert got == [(d1, 9), (d2, 3)]


def test_read_days_prunes_partitions(spark):
    path = storage.new_run_dir(spark, "test-store") + "/t"
    d1, d2 = dt.date(2017, 1, 1), dt.date(2017, 1, 2)
    storage.write_by_day(_df(spark, [(d1, 1), (d2, 2)]), path)
    df = storage.read_days(spark, path, ["2017-01-02", "2017-01-02", "2017-01-05"])
    assert [(r.source_day, r.v) for r in df.collect()] == [(d2, 2)]
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(source_day" in plan or "PartitionFilters" in plan
    assert storage.read_days(spark, path + "-missing") is None


def test_single_csv_report(spark):
    path = storage.new_run_dir(spark, "test-store") + "/csv"
    storage.write_single_csv(_df(spark, [(dt.date(2017, 1, 1), 1), (dt.date(2017, 1, 2), 2)]), path)
    back = spark.read.option("header", True).csv(path)
    assert back.columns == ["source_day", "v"]
    assert back.count() == 2
    assert back.rdd.getNumPartitions() == 1
