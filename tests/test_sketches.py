"""Approximate distinct counts and heavy hitters against exact answers on the small folder."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tripmart.jobs.layout import Layout, facts
from tripmart.jobs import sketches


def test_distinct_counts_within_five_percent(spark):
    folder = data_dir("sf0.001")
    fact = facts(spark, Layout.discover(spark, folder))
    exact = fact.agg(*[F.count_distinct(F.col(c)).alias(c) for c in fact.columns]).first().asDict()
    got = {r.column_name: r.approx_distinct for r in sketches.approx_distinct_counts(spark, folder).collect()}
    assert set(got) == set(fact.columns)
    for c, n in exact.items():
        assert abs(got[c] - n) <= 0.05 * n, (c, got[c], n)


def test_heavy_hitters_bounds(spark):
    folder = data_dir("sf0.001")
    fact = facts(spark, Layout.discover(spark, folder))
    n = fact.count()
    exact = {r.pickup_zone: r["count"] for r in fact.groupBy("pickup_zone").count().collect()}
    got = {r.pickup_zone: r.approx_trip_count for r in sketches.approx_top_pickup_zones(spark, folder).collect()}
    for zone, c in exact.items():
        if c >= 0.01 * n:
            assert zone in got and abs(got[zone] - c) <= 0.02 * c
        if c < 0.005 * n:
            assert zone not in got


def test_approx_quartiles_on_trip_tables_within_rank_bound(spark):
    import bisect
    import math

    from tripmart.jobs.layout import source_tables

    folder = data_dir("sf0.001")
    tables = source_tables(spark, Layout.discover(spark, folder))
    got = sketches.approx_profile_numeric(spark, folder).collect()
    assert got
    for r in got:
        df = tables[r.table_name].select(F.col(f"`{r.column_name}`").cast("double").alias("v"))
        values = sorted(v for (v,) in df.collect() if v is not None and not math.isnan(v))
        n = len(values)
        assert r["count"] == n
        if n == 0:
            assert r.p50 is None
            continue
        for q, value in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            lo, hi = bisect.bisect_left(values, value), bisect.bisect_right(values, value) - 1
            assert lo <= hi, (r.table_name, r.column_name, value)  # a value present in the column
            target = (n - 1) * q
            distance = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
            assert distance <= 0.01 * n, (r.table_name, r.column_name, q, value)
