"""Staging, keys, durations and reports on hand-made edge cases, in two session time zones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.fixtures import golden_raw_trips, golden_raw_zones
from tripmart.plans import models

EXPECTED = {
    # pickup time -> (minutes, pickup borough, pickup zone, dropoff borough, dropoff zone, trip_id)
    dt.datetime(2024, 1, 1, 10, 0, 59): (1, "Manhattan", "Alpha", "Queens", "Bravo, East", "43e8bab857b70fd618790f831d803534"),
    dt.datetime(2024, 1, 7, 23, 59, 1): (0, "Queens", "Bravo, East", "Unknown", "Unknown", "797ce8a5937b90db6b56cf4442a68263"),
    dt.datetime(2024, 1, 8, 0, 0): (-5, "Unknown", "Unknown", "Unknown", "Outside", "b90dce8d94c728f3dd21c010c5216958"),
    dt.datetime(2024, 3, 10, 1, 50): (40, "Queens", "Bravo, East", "Unknown", "Unknown", "30b0edbb89f513832daf21437f69369a"),
    None: (None, "Unknown", "Outside", "Manhattan", "Alpha", "9b8b01778b9e5075686071e08b1bc25c"),
}


@pytest.fixture(params=["UTC", "America/New_York"])
def zoned(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def _fact(spark):
    return models.build_facts(golden_raw_trips(spark), golden_raw_zones(spark))


def test_fact_rows_keys_and_durations(zoned):
    rows = _fact(zoned).collect()
    assert len(rows) == 5
    got = {
        r.pickup_datetime: (
            r.trip_duration_minutes, r.pickup_borough, r.pickup_zone, r.dropoff_borough, r.dropoff_zone, r.trip_id
        )
        for r in rows
    }
    assert got == EXPECTED


def test_survivor_is_first_in_order(spark):
    staged = models.stage_trips(golden_raw_trips(spark))
    first = staged.where(F.col("pickup_datetime") == F.lit("2024-01-01 10:00:59").cast("timestamp_ntz")).collect()
    assert [r.tip_amount for r in first] == [1.0]  # case 2 (tip 2.0) loses; case 3 fails the filter


def test_repeated_zone_id_doubles_its_trips(spark):
    zones = golden_raw_zones(spark).union(golden_raw_zones(spark).where("LocationID = 1"))
    fact = models.build_facts(golden_raw_trips(spark), zones)
    # trips with pickup or drop-off in zone 1: case 1 (pickup) and case 12 (drop-off)
    assert fact.count() == 7


def test_empty_zone_lookup_keeps_every_trip(spark):
    fact = models.build_facts(golden_raw_trips(spark), golden_raw_zones(spark, []))
    rows = fact.collect()
    assert len(rows) == 5
    assert {(r.pickup_borough, r.pickup_zone, r.dropoff_service_zone) for r in rows} == {("Unknown", "Unknown", "Unknown")}
