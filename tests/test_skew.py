"""A hot trip key holding a third of all rows, and the salted zone join used above the broadcast bound.

All rows are made up for the test.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.fixtures import GOLDEN_TRIPS, golden_raw_trips, golden_raw_zones
from tripmart.operators import dedup
from tripmart.plans import models
from tripmart.schemas import SURVIVOR_ORDER, TRIP_KEY
from tests.oracle import normalize

HOT = GOLDEN_TRIPS[0]


def _hot_rows():
    rows = list(GOLDEN_TRIPS)
    rows += [HOT] * 3000  # identical copies of one trip
    rows += [HOT[:10] + (float(i % 7), HOT[11]) for i in range(1200)]  # copies differing in tip
    return rows


def test_hot_key_numbering_and_survivor(spark):
    raw = golden_raw_trips(spark, _hot_rows())
    staged_names = models.rename_to_staged(raw)
    ranked = dedup.rank_duplicates(staged_names, TRIP_KEY, SURVIVOR_ORDER)
    hot = ranked.where(F.col("pickup_datetime") == F.lit("2024-01-01 10:00:59").cast("timestamp_ntz"))
    stats = hot.agg(F.count("*").alias("n"), F.min("row_num").alias("lo"), F.max("row_num").alias("hi"),
                    F.count_distinct("row_num").alias("d")).first()
    assert stats.n == stats.d == stats.hi == 3 + 3000 + 1200 and stats.lo == 1
    first = hot.where("row_num = 1").first()
    assert first.tip_amount == 0.0
    # Numbers follow the survivor order: all tip-0 copies come before tip-1 copies.
    max_zero = hot.where("tip_amount = 0").agg(F.max("row_num")).first()[0]
    min_one = hot.where("tip_amount = 1").agg(F.min("row_num")).first()[0]
    assert max_zero < min_one
    staged = models.stage_trips(raw)
    assert staged.count() == models.stage_trips(golden_raw_trips(spark)).count()


def test_salted_join_matches_broadcast(spark):
    trips = models.stage_trips(golden_raw_trips(spark, _hot_rows()))
    zones = models.stage_zones(golden_raw_zones(spark).union(golden_raw_zones(spark).where("LocationID = 2")))
    a = models.enrich_trips(trips, zones, broadcast=True)
    b = models.enrich_trips(trips, zones, broadcast=False)
    assert normalize([tuple(r) for r in a.collect()]) == normalize([tuple(r) for r in b.collect()])
    assert "__salt" in b._jdf.queryExecution().executedPlan().toString()
