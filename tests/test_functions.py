"""Column functions: key text, minute boundaries, weeks and null markers."""

from __future__ import annotations

from pyspark.sql import functions as F

from tripmart.functions.clock import micros_to_ntz, ntz_to_micros, trip_duration_minutes, week_start
from tripmart.functions.keys import amount_text, key_text, surrogate_key, timestamp_text
from tripmart.functions.nulls import normalize_nulls


def _one(spark, sql: str):
    return spark.sql(sql)


def test_key_text_and_hash(spark):
    df = spark.sql(
        "SELECT 1L AS v, TIMESTAMP_NTZ'2024-01-01 10:00:59' AS a, TIMESTAMP_NTZ'2024-01-01 10:01:01' AS b, "
        "1L AS p, 2L AS d, 10.0D AS t"
    )
    text = key_text(
        [(F.col("v"), "integer"), (F.col("a"), "timestamp"), (F.col("b"), "timestamp"),
         (F.col("p"), "integer"), (F.col("d"), "integer"), (F.col("t"), "amount")]
    )
    row = df.select(text.alias("k"), surrogate_key(text).alias("h")).first()
    assert row.k == "1-2024-01-01 10:00:59.000000-2024-01-01 10:01:01.000000-1-2-10.000000"
    assert row.h == "43e8bab857b70fd618790f831d803534"


def test_amount_and_timestamp_text(spark):
    df = spark.sql(
        "SELECT * FROM VALUES (-9.0D), (1e7D), (0.1234565D), (NULL), (1e40D) AS t(x)"
    ).select(amount_text(F.col("x")).alias("s"))
    assert [r.s for r in df.collect()] == ["-9.000000", "10000000.000000", "0.123457", None, "1" + "0" * 40 + ".000000"]
    ts = spark.sql(
        "SELECT * FROM VALUES (TIMESTAMP_NTZ'2024-03-10 02:30:00.5'), (TIMESTAMP_NTZ'2024-01-01 10:00:59'), "
        "(TIMESTAMP_NTZ'2024-01-01 10:00:59.000001'), (TIMESTAMP_NTZ'2002-12-31 23:59:59.999999'), (NULL) AS v(t)"
    ).select(timestamp_text(F.col("t")).alias("s"))
    assert [r.s for r in ts.collect()] == [
        "2024-03-10 02:30:00.500000",
        "2024-01-01 10:00:59.000000",
        "2024-01-01 10:00:59.000001",
        "2002-12-31 23:59:59.999999",
        None,
    ]


def test_minute_boundaries_ignore_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Australia/Lord_Howe"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = spark.sql(
                "SELECT * FROM VALUES "
                "(TIMESTAMP_NTZ'2024-01-01 10:00:59', TIMESTAMP_NTZ'2024-01-01 10:01:01'), "
                "(TIMESTAMP_NTZ'2024-03-10 01:50:00', TIMESTAMP_NTZ'2024-03-10 02:30:00'), "
                "(TIMESTAMP_NTZ'2024-01-08 00:00:00', TIMESTAMP_NTZ'2024-01-07 23:55:00'), "
                "(NULL, TIMESTAMP_NTZ'2024-01-07 23:55:00') AS t(a, b)"
            )
            got = [r.m for r in df.select(trip_duration_minutes(F.col("a"), F.col("b")).alias("m")).collect()]
            assert got == [1, 40, -5, None], zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_micros_round_trip_and_weeks(spark):
    df = spark.sql(
        "SELECT * FROM VALUES (TIMESTAMP_NTZ'2024-03-10 02:30:00.123456'), (TIMESTAMP_NTZ'1969-12-31 23:59:59.5'), "
        "(TIMESTAMP_NTZ'2002-06-02 12:00:00') AS t(ts)"
    )
    out = df.select("ts", micros_to_ntz(ntz_to_micros(F.col("ts"))).alias("back"), week_start(F.col("ts")).alias("w"))
    for r in out.collect():
        assert r.ts == r.back
    weeks = [str(r.w) for r in out.collect()]
    assert weeks == ["2024-03-04", "1969-12-29", "2002-05-27"]


def test_normalize_nulls_is_idempotent(spark):
    df = spark.sql(
        "SELECT * FROM VALUES (CAST('NaN' AS DOUBLE), 'nan'), (1.0D, 'NaT'), (0.0D, 'NaN'), "
        "(-1.0D, ' nan'), (NULL, 'banana'), (2.0D, 'NAN') AS t(x, s)"
    )
    once = normalize_nulls(df)
    rows = [tuple(r) for r in once.collect()]
    assert rows == [(None, None), (1.0, None), (0.0, "NaN"), (-1.0, " nan"), (None, "banana"), (2.0, "NAN")]
    assert [tuple(r) for r in normalize_nulls(once).collect()] == rows
    assert [(f.name, f.dataType) for f in once.schema] == [(f.name, f.dataType) for f in df.schema]
