import datetime as dt

from pyspark.sql import functions as F

from pulsewatch.functions import epoch_seconds, hour_start, parse_reading_time


def _utc(*a):
    return dt.datetime(*a)


def test_parse_reading_time_cases(spark):
    # Malformed times below are made up for the test.
    rows = [
        ("2025-03-01 10:00:00.123456", _utc(2025, 3, 1, 10, 0, 0, 123456)),
        ("2025-03-01 10:00:00.12", _utc(2025, 3, 1, 10, 0, 0, 120000)),
        ("2025-03-01 10:00:00.1", _utc(2025, 3, 1, 10, 0, 0, 100000)),
        ("2025-03-01 10:00:00", None),
        ("2025-03-01T10:00:00Z", None),
        ("junk", None),
        ("", None),
        ("N/A", None),
        (" 2025-03-01 10:00:00.123456 ", None),
        ("2025-02-30 10:00:00.000001", None),
        ("2025-03-01 24:00:00.000001", None),
        ("2025-03-01 10:00:60.000001", None),
        ("1740906763", None),
        ("٢٠٢٥-03-01 00:00:00.1", None),
        ("2025-03-01 10:00:00.1234567", None),
        (None, None),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows], "t string")
    got = [r[0] for r in df.select(parse_reading_time("t")).collect()]
    assert got == [r[1] for r in rows]


def test_parse_does_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([("2025-03-01 23:30:00.5",)], "t string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        a = df.select(F.unix_micros(parse_reading_time("t")), epoch_seconds(parse_reading_time("t")),
                      F.unix_micros(hour_start(parse_reading_time("t")))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    b = df.select(F.unix_micros(parse_reading_time("t")), epoch_seconds(parse_reading_time("t")),
                  F.unix_micros(hour_start(parse_reading_time("t")))).first()
    expected = int(dt.datetime(2025, 3, 1, 23, 30, 0, 500000, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    assert tuple(a) == tuple(b) == (expected, expected // 1_000_000, expected - expected % 3_600_000_000)


def test_epoch_floors_before_1970(spark):
    df = spark.createDataFrame([("1969-12-31 23:59:59.5",)], "t string")
    assert df.select(epoch_seconds(parse_reading_time("t"))).first()[0] == -1
