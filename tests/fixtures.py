"""Small hand-made trip and zone rows covering the edge cases of staging and keys.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tripmart.schemas import RAW_TRIP_SCHEMA, RAW_ZONE_SCHEMA


def ts(text: str | None):
    return None if text is None else dt.datetime.fromisoformat(text)


# case, vendor, pickup, dropoff, passengers, distance, pickup zone, dropoff zone, payment, fare, tip, total
GOLDEN_TRIPS = [
    (1, 1, "2024-01-01 10:00:59", "2024-01-01 10:01:01", 1, 1.0, 1, 2, 1, 8.0, 1.0, 10.0),
    (2, 1, "2024-01-01 10:00:59", "2024-01-01 10:01:01", 1, 1.0, 1, 2, 1, 8.0, 2.0, 10.0),
    (3, 1, "2024-01-01 10:00:59", "2024-01-01 10:01:01", 0, 1.0, 1, 2, 1, 8.0, 0.0, 10.0),
    (4, 2, "2024-01-02 08:00:00", "2024-01-02 08:10:00", 1, 0.0, 1, 2, 1, 8.0, 0.0, 9.0),
    (5, 2, "2024-01-02 09:00:00", "2024-01-02 09:10:00", 1, 2.0, 1, 2, 1, -8.0, 0.0, -9.0),
    (6, 2, "2024-01-02 10:00:00", "2024-01-02 10:10:00", None, 2.0, 1, 2, 0, 8.0, 0.0, 9.0),
    (7, 2, "2024-01-02 11:00:00", "2024-01-02 11:10:00", 1, float("nan"), 1, 2, 1, 8.0, 0.0, 9.0),
    (8, None, "2024-01-07 23:59:01", "2024-01-07 23:59:59", 2, 3.0, 2, 999, 2, 20.0, 0.0, 25.5),
    (9, None, "2024-01-07 23:59:01", "2024-01-07 23:59:59", 2, 3.0, 2, 999, 2, 20.0, 0.0, 25.5),
    (10, 2, "2024-01-08 00:00:00", "2024-01-07 23:55:00", 1, 4.0, 3, 4, 0, 12.0, 0.0, 14.5),
    (11, 1, "2024-03-10 01:50:00", "2024-03-10 02:30:00", 3, 9.0, 2, None, 1, 40.0, 5.0, 50.0),
    (12, 1, None, "2024-01-09 12:00:00", 1, 1.0, 4, 1, None, 5.0, 0.0, None),
]

GOLDEN_ZONES = [
    (1, "Manhattan", "Alpha", "Core"),
    (2, "Queens", "Bravo, East", "Airport"),
    (3, "Unknown", None, None),
    (4, None, "Outside", None),
]


def golden_raw_trips(spark: SparkSession, rows=GOLDEN_TRIPS) -> DataFrame:
    out = []
    for case, vendor, pu, do, pax, dist, pul, dol, pay, fare, tip, total in rows:
        out.append(
            (
                vendor, ts(pu), ts(do), pax, dist, 1, "N", pul, dol, pay, fare,
                0.0, 0.5, tip, 0.0, 1.0, total, 2.5, 0.0,
            )
        )
    return spark.createDataFrame(out, RAW_TRIP_SCHEMA)


def golden_raw_zones(spark: SparkSession, rows=GOLDEN_ZONES) -> DataFrame:
    return spark.createDataFrame(rows, RAW_ZONE_SCHEMA)
