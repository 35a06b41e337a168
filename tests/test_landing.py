"""Landing notices: inventory, reader choice and exactly-once intake across restarts.

The notices and files here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.fixtures import golden_raw_trips
from tripmart.plans.models import stage_trips, stage_zones, zone_dimension
from tripmart.streaming.landing import FileLedger, ingest_handler, trip_file_loader
from tripmart.streaming.sinks import run_to_completion

NOTICE_SCHEMA = "notice_id bigint, noticed_at timestamp_ntz, path string, size_bytes bigint, modified_at timestamp_ntz"
B = "/landing/taxi/batch_00ff"


def _t(h: int):
    return dt.datetime(2024, 1, 1, h)


def _notices(spark, rows):
    return spark.createDataFrame(rows, NOTICE_SCHEMA)


def test_each_file_is_taken_once_at_its_first_notice(spark, scratch_dir):
    notices_dir = os.path.join(scratch_dir, "notices")
    run = os.path.join(scratch_dir, "run")
    data = os.path.join(scratch_dir, "batch_00ff")  # a landing batch folder
    os.makedirs(data)
    # Real trip files the notices point at, so the loader can land their rows.
    for name, rows in (("a.parquet", 3), ("b.parquet", 2)):
        tmp = os.path.join(scratch_dir, f"tmp_{name}")
        golden_raw_trips(spark).limit(rows).coalesce(1).write.parquet(tmp)
        part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        os.rename(os.path.join(tmp, part), os.path.join(data, name))
    schema = _notices(spark, []).schema
    ledger = FileLedger(spark, os.path.join(run, "taken"))
    loader = trip_file_loader(spark, os.path.join(run, "raw"))
    pattern = r"^.*/batch_00ff$"

    def arrive(name, rows):
        tmp = os.path.join(scratch_dir, f"tmp_{name}")
        _notices(spark, rows).coalesce(1).write.parquet(tmp)
        os.makedirs(notices_dir, exist_ok=True)
        part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        os.rename(os.path.join(tmp, part), os.path.join(notices_dir, f"{name}.parquet"))

    def run_once():
        stream = spark.readStream.schema(schema).parquet(notices_dir)
        run_to_completion(stream, os.path.join(run, "checkpoint"), [ingest_handler(ledger, loader, pattern)])

    a, b = os.path.join(data, "a.parquet"), os.path.join(data, "b.parquet")
    arrive("n1", [(2, _t(2), a, 10, _t(1)), (1, _t(1), a, 9, _t(1)), (3, _t(1), a + ".tmp", 1, _t(1))])
    run_once()
    arrive("n2", [(4, _t(5), a, 11, _t(4)), (5, _t(6), b, None, _t(6))])
    run_once()
    run_once()
    taken = {r.path: (r.notice_id, r.size_bytes) for r in ledger.taken().collect()}
    assert taken == {a: (1, 9), b: (5, None)}
    landed = spark.read.parquet(os.path.join(run, "raw"))
    assert {r.source_file: r["count"] for r in landed.groupBy("source_file").count().collect()} == {
        "a.parquet": 3,
        "b.parquet": 2,
    }


def _uploads(rows, path, hour):
    return rows.withColumns({"path": F.lit(path), "modified_at": F.lit(str(_t(hour))).cast("timestamp_ntz")})
