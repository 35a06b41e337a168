"""Monthly trip files of any number, shape and age."""

from __future__ import annotations

import os
import shutil
import subprocess
import sys

import pytest

from tests.conftest import data_dir
from tripmart.jobs import profiles, streams, trips


@pytest.fixture
def landing(spark, scratch_dir):
    """January in three part files, February as one file, and a March file 30 days older than the others."""
    source = data_dir("sf0.001")
    january = spark.read.parquet(f"{source}/trips_jan.parquet")
    january.repartition(3).write.parquet(f"{scratch_dir}/trips_jan.parquet")
    for name in ("trips_feb.parquet", "zone_lookup.parquet"):
        shutil.copyfile(f"{source}/{name}", f"{scratch_dir}/{name}")
    march = f"{scratch_dir}/trips_2024-03.parquet"
    shutil.copyfile(f"{source}/trips_feb.parquet", march)
    old = os.path.getmtime(f"{scratch_dir}/trips_feb.parquet") - 30 * 86400
    os.utime(march, (old, old))
    return scratch_dir


COUNTS = {"trips_jan.parquet": 3700, "trips_feb.parquet": 950, "trips_2024-03.parquet": 950}


def test_every_month_is_loaded_under_its_own_name(spark, landing):
    assert {r.file_name: r.row_count for r in trips.load_row_counts(spark, landing).collect()} == COUNTS


def test_a_stream_takes_old_files_and_part_files(spark, landing):
    assert {r.file_name: r.row_count for r in streams.stream_load_row_counts(spark, landing).collect()} == COUNTS


def test_part_files_have_their_months_period(spark, landing):
    whole = {tuple(r) for r in trips.out_of_period_trips(spark, data_dir("sf0.001")).collect()}
    parts = {tuple(r) for r in trips.out_of_period_trips(spark, landing).collect()}
    assert whole == {r for r in parts if r[0] != "trips_2024-03.parquet"}


def test_preview_has_three_rows_of_part_files(spark, landing):
    assert [r.row_index for r in profiles.preview_rows(spark, landing).collect()] == [0, 1, 2]


def test_a_file_of_no_known_month_is_an_error(spark, landing):
    shutil.copyfile(f"{landing}/trips_feb.parquet", f"{landing}/trips_extra.parquet")
    with pytest.raises(ValueError, match="trips_extra"):
        trips.load_row_counts(spark, landing)


SESSION = """
import sys
from pyspark.sql import SparkSession
from tripmart.session import stored
builder = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false")
if sys.argv[1:]:
    builder = builder.config("spark.checkpoint.dir", sys.argv[1])
print(stored(builder.getOrCreate().range(3), "test").count())
"""


def test_a_session_needs_a_shared_folder(scratch_dir):
    env = os.environ | {"SPARK_CONF_DIR": scratch_dir, "PYTHONPATH": os.pathsep.join(sys.path)}
    run = lambda *args: subprocess.run([sys.executable, "-c", SESSION, *args], env=env, capture_output=True, text=True)
    assert "spark.checkpoint.dir is not set" in run().stderr
    assert run(f"{scratch_dir}/shared").stdout.strip() == "3"
