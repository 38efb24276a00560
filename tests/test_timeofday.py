import datetime as dt

from typoclock.functions.timeofday import local_timestamp, with_time_of_day

CASES = [
    ("1483228800000", 0, dt.datetime(2017, 1, 1, 0, 0, 0), "night"),
    ("1483250399999", 0, dt.datetime(2017, 1, 1, 5, 59, 59, 999000), "night"),
    ("1483250400000", 0, dt.datetime(2017, 1, 1, 6, 0, 0), "morning"),
    ("1483230600000", 19800, dt.datetime(2017, 1, 1, 6, 0, 0), "morning"),
    ("1483228800000", 43200, dt.datetime(2017, 1, 1, 12, 0, 0), "afternoon"),
    ("1483228800000", -21600, dt.datetime(2016, 12, 31, 18, 0, 0), "evening"),
    ("1483228800000", -1, dt.datetime(2016, 12, 31, 23, 59, 59), "evening"),
    ("1489285800000", 0, dt.datetime(2017, 3, 12, 2, 30, 0), "night"),
    (None, 0, None, None),
    ("x", 0, None, None),
    ("", 0, None, None),
    ("NaN", 0, None, None),
    (" 1483228800000", 0, None, None),
    ("+1483228800000", 0, None, None),
    ("1483228800000\n", 0, None, None),
    ("99999999999999999999", 0, None, None),
]


def test_local_time_table_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("America/New_York", "Asia/Kolkata", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = spark.createDataFrame(
                [(i, c[0], c[1]) for i, c in enumerate(CASES)], "i int, timestamp_ms string, utc_offset bigint"
            )
            rows = with_time_of_day(df).orderBy("i").collect()
            assert [r.ts for r in rows] == [c[2] for c in CASES], zone
            assert [r.time_bucket for r in rows] == [c[3] for c in CASES], zone
            ok = [r for r in rows if r.ts is not None]
            assert all(r.hour == r.ts.hour and r.minute == r.ts.minute and r.second == r.ts.second for r in ok)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_ts_type_is_ntz(spark):
    df = spark.createDataFrame([("1483228800000", 0)], "timestamp_ms string, utc_offset bigint")
    assert dict(with_time_of_day(df).dtypes)["ts"] == "timestamp_ntz"


def test_times_far_from_now(spark):
    rows = [("253402300800000", 0), ("9223372036854775807", 0), ("-9223372036854775808", -3600), ("-62135596800001", 0)]
    df = spark.createDataFrame(rows, "ms string, off long")
    got = [r[0] for r in df.select(local_timestamp("ms", "off").cast("string")).collect()]
    assert got == ["+10000-01-01 00:00:00", None, None, "0000-12-31 23:59:59.999"]
