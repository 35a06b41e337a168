"""Streaming staging and reports: files arrive between restarts, better copies come late.

All trip rows here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.fixtures import GOLDEN_TRIPS, golden_raw_trips
from tripmart.jobs import streams
from tripmart.jobs.layout import Layout, TripFile
from tripmart.plans import models
from tests.oracle import normalize


def _rows(df):
    return normalize([tuple(r) for r in df.collect()])


def _write_zones(folder: str) -> None:
    with open(os.path.join(folder, "zones.csv"), "w", encoding="utf-8") as fh:
        fh.write('"LocationID","Borough","Zone","service_zone"\n1,"Manhattan","Alpha","Core"\n')
        fh.write('2,"Queens","Bravo, East","Airport"\n3,"Unknown","N/A","N/A"\n4,"N/A","Outside","N/A"\n2,"Queens","Bravo again","Airport"\n')


# Later arrivals: a better copy of case 1 (tip 0.5 sorts before 1.0), a better copy of
# case 12 whose payment code replaces a NULL one, an invalid copy of case 8 that must
# not displace it, a late trip from December, and an exact copy of case 10.
LATER = [
    (13, 1, "2024-01-01 10:00:59", "2024-01-01 10:01:01", 1, 1.0, 1, 2, 1, 8.0, 0.5, 10.0),
    (16, 1, None, "2024-01-09 12:00:00", 1, 1.0, 4, 1, 3, 5.0, 0.0, None),
    (14, None, "2024-01-07 23:59:01", "2024-01-07 23:59:59", 0, 3.0, 2, 999, 2, 20.0, 0.0, 25.5),
    (15, 2, "2023-12-02 08:00:00", "2023-12-02 08:20:00", 1, 3.0, 2, 1, 1, 12.0, 0.0, 15.0),
    GOLDEN_TRIPS[9],
]


@pytest.fixture
def landing(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "landing")
    os.makedirs(folder)
    _write_zones(folder)
    layout = Layout(
        folder,
        trip_files=(TripFile("part_*.parquet", dt.date(2024, 1, 1)),),
        zone_file="zones.csv",
    )

    def land(rows, name):
        tmp = os.path.join(scratch_dir, f"tmp_{name}")
        golden_raw_trips(spark, rows).coalesce(1).write.parquet(tmp)
        part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        os.rename(os.path.join(tmp, part), os.path.join(folder, f"part_{name}.parquet"))

    return layout, land, os.path.join(scratch_dir, "run")


def _batch_models(spark, layout, rows):
    from tripmart.jobs.layout import raw_zones

    return models.stage_trips(golden_raw_trips(spark, rows)), raw_zones(spark, layout)


def test_staged_trips_after_late_better_copies(spark, landing):
    layout, land, run = landing
    land(GOLDEN_TRIPS[:6], "a")
    streams.staged_trips_pass(spark, layout, run)
    land(GOLDEN_TRIPS[6:], "b")
    land(LATER, "c")
    got = streams.staged_trips_pass(spark, layout, run, max_files_per_trigger=1)
    again = streams.staged_trips_pass(spark, layout, run)
    staged, _ = _batch_models(spark, layout, GOLDEN_TRIPS + LATER)
    assert _rows(got) == _rows(staged)
    assert _rows(again) == _rows(staged)
    best = got.where(F.col("pickup_datetime") == F.lit("2024-01-01 10:00:59").cast("timestamp_ntz")).collect()
    assert [r.tip_amount for r in best] == [0.5]


def test_files_land_once_across_restarts(spark, landing):
    layout, land, run = landing
    land(GOLDEN_TRIPS, "a")
    first = {r.file_name: r.row_count for r in streams.load_counts_pass(spark, layout, run).collect()}
    land(LATER, "b")
    second = {r.file_name: r.row_count for r in streams.load_counts_pass(spark, layout, run).collect()}
    third = {r.file_name: r.row_count for r in streams.load_counts_pass(spark, layout, run).collect()}
    assert first == {"part_a.parquet": 12}
    assert second == third == {"part_a.parquet": 12, "part_b.parquet": 5}
