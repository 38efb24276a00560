import datetime as dt

from pyspark.sql import functions as F

from typoclock.operators import cohort
from typoclock.sources.tweets import FLAT_COLUMNS

D1 = dt.date(2017, 1, 1)
D2 = dt.date(2017, 1, 2)
MORNING = "1483261200000"  # 09:00 UTC
EVENING = "1483297200000"  # 19:00 UTC
NIGHT = "1483232400000"  # 01:00 UTC


def _flat(spark, rows):
    # rows: (id, user_id, lang, timestamp_ms, utc_offset, day)
    data = [
        (i, f"text {i}", lang, lang, uid, "u", False, ts, "Z", off, day, f"{day:%Y-%m}/{day:%d}/00/00.json.bz2")
        for i, uid, lang, ts, off, day in rows
    ]
    schema = (
        "id bigint, text string, lang string, user_lang string, user_id bigint, username string, verified boolean, "
        "timestamp_ms string, time_zone string, utc_offset bigint, source_day date, archive_file string"
    )
    return spark.createDataFrame(data, schema).select(*FLAT_COLUMNS)


def _kept(spark, rows, **kw):
    out = cohort.select_cohort(_flat(spark, rows), **kw).collect()
    return sorted((r.id, r.time_window_count, r.time_bucket) for r in out)


def test_activity_cases(spark):
    rows = [
        (1, 10, "en", MORNING, 0, D1), (2, 10, "en", EVENING, 0, D1),  # two buckets: kept
        (3, 11, "en", MORNING, 0, D1), (4, 11, "en", MORNING, 0, D1), (5, 11, "en", MORNING, 0, D1),  # one bucket
        (6, 12, "en", MORNING, 0, D1), (7, 12, "en", EVENING, 0, D2),  # buckets on different days
        (8, 13, "en", MORNING, 0, D1), (9, 13, "fr", EVENING, 0, D1),  # second bucket in another language
        (10, None, "en", MORNING, 0, D1), (11, None, "en", EVENING, 0, D1),  # no user
        (12, 14, "nl", NIGHT, 0, D1), (13, 14, "nl", MORNING, None, D1), (14, 14, "nl", EVENING, 0, D1),
        (15, 15, "EN", MORNING, 0, D1), (16, 15, "en-gb", EVENING, 0, D1), (17, 15, "nl ", NIGHT, 0, D1),
        (18, 16, "en", MORNING, 0, D1), (19, 16, "en", "x", 0, D1), (20, 16, "en", None, 0, D1),
    ]
    assert _kept(spark, rows) == [
        (1, 2, "morning"), (2, 2, "evening"), (12, 2, "night"), (14, 2, "evening"),
    ]


def test_repeated_rows_stay_and_threshold_is_a_parameter(spark):
    rows = [(1, 10, "en", MORNING, 0, D1), (1, 10, "en", MORNING, 0, D1), (2, 10, "en", EVENING, 0, D1),
            (3, 10, "en", NIGHT, 0, D1)]
    assert [r[0] for r in _kept(spark, rows)] == [1, 1, 2, 3]
    assert _kept(spark, rows, min_buckets=4) == []
    assert len(_kept(spark, rows, min_buckets=3)) == 4


def test_salted_cohort_equals_plain(spark):
    rows = [(i, 10 if i % 3 else 11, "en", [MORNING, EVENING, NIGHT][i % 3], 0, D1) for i in range(60)]
    plain = _kept(spark, rows)
    salted = _kept(spark, rows, skew={"min_hot_rows": 10, "rows_per_split": 7})
    assert plain == salted and len(plain) == 40


def test_activity_is_one_aggregation(spark):
    act = cohort.user_day_activity(cohort.study_posts(_flat(spark, [(1, 10, "en", MORNING, 0, D1)])))
    plan = act._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert act.select(F.sum("n_posts")).first()[0] == 1
